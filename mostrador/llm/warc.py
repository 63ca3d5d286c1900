"""Read and write web archives (WARC) as a chunked record table.

Payloads are streamed in both directions as rows keyed by record id and chunk number, so Python never
buffers a whole record and records being read may exceed Spark's value size limit. Each chunk read
includes the payload's cumulative size and running SHA-1, so the last chunk describes the full payload.
The table is lossless: records can be filtered and written to new archives byte for byte.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.exact_dedup import resolve_duplicates
from mostrador.llm.outputs import unique_file_name, create_output_folder
from mostrador.llm.warc_format import (
    base32,
    read_records,
    build_response_header,
    write_record,
)
from mostrador.operators.joins import salted_join
from mostrador.sources.folders import SharedPath
from mostrador.sources.scratch import materialize
from mostrador.sources.workers import create_file, map_rows, open_file

CHUNK_BYTES = 1 << 16

_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "Page-ID"
_FIELD_TO_COLUMN = {
    "WARC-Record-ID": "record_id",
    "WARC-Type": "record_type",
    _PAGE_ID_FIELD: "page_id",
    "WARC-Target-URI": "url",
    "WARC-Date": "captured_at",
    "WARC-Refers-To": "refers_to_record",
    "WARC-Payload-Digest": "stated_digest",
}
_CHUNK_SCHEMA = f"""
    archive string, record_number long, {", ".join(f"{name} string" for name in _FIELD_TO_COLUMN.values())},
    http_status int, content_type string,
    chunk_number int, head binary, data binary, bytes_so_far long, digest_so_far string, is_last boolean
"""

# (header, payload chunks) pairs. A record's chunks must be consumed before advancing to the next record.
_Records = Iterator[tuple[bytes, Iterable[bytes]]]


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive writer settings. Payloads smaller than ``min_revisit_bytes`` are not deduplicated."""

    min_revisit_bytes: int = 0
    chunk_bytes: int = CHUNK_BYTES
    file_bytes: int = 1 << 28
    compression_level: int = 3


def _chunk_pages(pages: DataFrame, archiving: ArchiveConfig) -> DataFrame:
    """Split pages into consecutive chunks, with one empty chunk per revisit. Only duplicates are shuffled."""
    page_id = F.col("page_id").cast("long")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    # Deduplicate payloads by SHA-256, since pages can be crafted to collide under SHA-1.
    resolved_pages = resolve_duplicates(
        pages.select(
            page_id.alias("page_id"),
            F.col("url").cast("string").alias("url"),
            payload.alias("payload"),
            F.unhex(F.sha2(payload, 256)).alias("digest"),
            F.struct(
                page_id.isNull().alias("nameless"), F.bitwise_not(page_id).alias("age")
            ).alias("preference"),
        )
    )
    is_revisit = ~F.col("kept") & (F.length("payload") >= archiving.min_revisit_bytes)
    stored_bytes = F.when(is_revisit, 0).otherwise(F.length("payload"))
    records = resolved_pages.select(
        *("payload", "page_id", "url", "digest", "kept"),
        is_revisit.alias("is_revisit"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.length("payload").alias("size"),
        F.greatest(F.ceil(stored_bytes / archiving.chunk_bytes), F.lit(1))
        .cast("int")
        .alias("chunks"),
    )
    data = F.substr(
        "payload",
        F.col("chunk_number") * archiving.chunk_bytes + 1,
        F.lit(archiving.chunk_bytes),
    )
    return records.withColumn(
        "chunk_number", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    ).select(*records.columns[1:], F.when(~F.col("is_revisit"), data).alias("data"))


def _records_from_pages(
    namespace: uuid.UUID, date: str, rows: Iterator[tuple]
) -> _Records:
    for (
        page_id,
        url,
        digest,
        is_canonical,
        is_revisit,
        sha1,
        size,
        num_chunks,
        data,
    ) in rows:
        # Derive the response id from the payload digest so revisits can reference it without a join.
        response_id = uuid.uuid5(namespace, digest.hex())
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": f"<{(response_id if is_canonical else uuid.uuid4()).urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": quote(url, safe=punctuation) if url else "about:blank",
            "WARC-Payload-Digest": f"sha1:{base32(sha1)}",
            _PAGE_ID_FIELD: page_id,
        }
        if is_revisit:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": f"<{response_id.urn}>",
            }
        payload = (
            ()
            if is_revisit
            else chain([data], (row[-1] for row in islice(rows, num_chunks - 1)))
        )
        yield build_response_header(fields, size, with_payload=not is_revisit), payload


def _verify_chunks(place: tuple[str, int], chunks: Iterator[tuple]) -> Iterator[bytes]:
    """Yield each chunk's data, raising ``ValueError`` on a running digest mismatch or an incomplete record."""
    digest = hashlib.sha1(usedforsecurity=False)
    is_complete = False
    for *_, data, expected_digest, is_last in chunks:
        digest.update(data or b"")
        is_valid = data is not None and base32(digest.digest()) == expected_digest
        is_complete = is_valid and is_last
        if not is_valid:
            break
        yield data
    if not is_complete:
        raise ValueError(
            "{}: record {} has a missing, repeated or changed chunk".format(*place)
        )


def _records_from_chunks(rows: Iterator[tuple]) -> _Records:
    for record_key, chunks in groupby(rows, itemgetter(0, 1)):
        first_chunk = next(chunks)
        yield first_chunk[2] or b"", _verify_chunks(
            record_key, chain([first_chunk], chunks)
        )


def _write_files(
    folder: str,
    archiving: ArchiveConfig,
    as_records: Callable[[Iterator[tuple]], _Records],
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    records = as_records(rows)
    for file_index, first_record in zip(count(), records):
        file_name = f"{unique_file_name(file_index)}.warc.gz"
        record_count = 0
        with create_file(f"{folder}/{file_name}") as file:
            for header, payload in chain([first_record], records):
                write_record(file, header, payload, archiving.compression_level)
                record_count += 1
                if file.tell() >= archiving.file_bytes:
                    break
        yield file_name, record_count


def _write_folder(
    rows: DataFrame,
    as_records: Callable[[Iterator[tuple]], _Records],
    folder: str,
    archiving: ArchiveConfig,
) -> DataFrame:
    folder = create_output_folder(rows.sparkSession, folder)
    manifest = map_rows(
        rows,
        partial(_write_files, folder, archiving, as_records),
        "name string, n_records long",
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return archive_paths(rows.sparkSession, folder)


def write_archives(
    pages: DataFrame,
    folder: str,
    archiving: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return :func:`archive_paths`.

    ``folder`` must be empty or new. Among pages with the same payload, the one with the largest id
    becomes the response record and the rest become revisit records. A null id ranks lowest and is
    omitted from its record; among duplicate rows, only one is the response. Null html is treated as
    empty. A null or empty URL is written as ``about:blank``; whitespace, control and non-ASCII
    characters in URLs are percent-encoded.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return _write_folder(
        _chunk_pages(pages, archiving),
        partial(_records_from_pages, uuid.uuid4(), date),
        folder,
        archiving,
    )


def write_chunks(
    chunks: DataFrame, folder: str, archiving: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write records from :func:`read_chunks` to new archives unchanged, and return :func:`archive_paths`.

    ``folder`` must be empty or new. Rows may be in any order, and no record is ever fully buffered.
    Records from the same archive keep their order and are processed by a single task, as on read. A
    record with a missing, duplicate or modified chunk fails the job.
    """
    sorted_chunks = chunks.repartition("archive").sortWithinPartitions(
        "archive", "record_number", "chunk_number"
    )
    rows = sorted_chunks.select(
        "archive", "record_number", "head", "data", "digest_so_far", "is_last"
    )
    return _write_folder(rows, _records_from_chunks, folder, archiving)


def archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each completed archive in ``folder``, as listed in its manifest."""
    folder = SharedPath(spark, folder).uri()
    return spark.read.parquet(f"{folder}/{_MANIFEST}").select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path")
    )


def _read_archives(
    chunk_bytes: int, with_data: bool, paths: Iterator[tuple]
) -> Iterator[tuple]:
    field_names = [name.lower() for name in _FIELD_TO_COLUMN]
    for (path,) in paths:
        with io.BufferedReader(open_file(path), 1 << 20) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if file.peek(2).startswith(b"\x1f\x8b")
                else file
            )
            try:
                for i, (header, fields, status, content_type, chunks) in enumerate(
                    read_records(stream, chunk_bytes)
                ):
                    record = (
                        path,
                        i,
                        *map(fields.get, field_names),
                        status,
                        content_type,
                    )
                    for chunk_number, (data, *progress) in enumerate(chunks):
                        content = (
                            (None if chunk_number else header, data)
                            if with_data
                            else (None, None)
                        )
                        yield *record, chunk_number, *content, *progress
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def read_chunks(
    paths: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Stream the plain or gzipped archive at each ``path`` URI, one per task, into the chunked record table.

    Each row has ``record_id``, ``chunk_number``, up to ``chunk_bytes`` of the payload as ``data``,
    ``bytes_so_far``, ``digest_so_far`` (base32 SHA-1) and ``is_last``. It also repeats the record's
    ``archive``, ``record_number``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``refers_to_record``, ``stated_digest``, ``http_status`` and the payload's ``content_type``, which
    are null if missing or malformed. Chunk 0 has the record's headers in ``head``. An empty payload
    yields one empty chunk. A corrupt archive fails the job with an error that includes its path.
    """
    partitioned_paths = paths.select("path").repartitionByRange(
        max(paths.count(), 1), "path"
    )
    chunks = map_rows(
        partitioned_paths,
        partial(_read_archives, chunk_bytes, with_data),
        _CHUNK_SCHEMA,
    )
    column_types = {"page_id": "long", "captured_at": "timestamp"}
    return chunks.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with ``record_id``, ``record_type``, ``page_id``, ``url`` and payload metadata.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. A revisit takes both from
    the record it references, along with that record's page id as ``refers_to``; all three are null if
    that record is not in ``chunks``. ``intact`` is true if the computed digest matches the declared one.
    """
    header_cols = [
        "record_id",
        "record_type",
        "page_id",
        "url",
        "refers_to_record",
        "stated_digest",
    ]
    records = materialize(
        chunks.filter("is_last").select(*header_cols, "bytes_so_far", "digest_so_far")
    ).withColumnsRenamed(
        {"bytes_so_far": "payload_bytes", "digest_so_far": "payload_digest"}
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    ).dropDuplicates(["refers_to_record"])
    revisits = salted_join(
        records.filter(is_revisit).drop(*payload_cols),
        originals,
        ["refers_to_record"],
        "left",
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).select(
        *("record_id", "record_type", "page_id", "url", *payload_cols, "refers_to"),
        (F.col("stated_digest") == F.concat(F.lit("sha1:"), "payload_digest")).alias(
            "intact"
        ),
    )
