"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled per epoch and concatenated into a stream, which is split into blocks
of equal word count. The mix is a sequence of slots. Each slot is assigned to the source whose cumulative
weight interval contains the slot's van der Corput point, and a source's n-th slot gets its n-th block.
Every contiguous range of the mix therefore matches the target proportions to within a few blocks.

All ranks and offsets are blockwise prefix sums, so no single task holds a whole source or the list of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.documents import document_key, document_text, row_struct
from mostrador.operators.joins import salted_join
from mostrador.operators.ordering import running_totals
from mostrador.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"

# The range join between points and source intervals uses bins of 64 points.
_CELL_BITS = 6


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` maps sources to weights, and unlisted sources are excluded. If it is a sequence, the
    weights are assigned cyclically to the sources sorted by name, nulls last. The total word budget is
    ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` times its own word
    count, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(values) < 0
            or self.budget < 0
            or min(self.max_epochs, self.block_words) < 1
        ):
            raise ValueError(
                "need weights and a budget of at least 0, and at least one epoch and word per block"
            )

    def weight(self, source: Column, source_number: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        return F.get(
            F.lit([float(weight) for weight in self.weights]),
            ((source_number - 1) % len(self.weights)).cast("int"),
        )


@dataclass(frozen=True)
class MixPlan:
    """A mix schedule, without the document text.

    ``documents`` has one row per input row, with its ``row`` id, ``doc``, ``source``, ``size`` in words,
    ``source_size`` and the source's ``target``. ``pieces`` defines the mix, in ``slot`` and ``offset``
    order: each piece is ``n_words`` words of document ``row``, starting at ``first_word``, in a given ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(sampled_counts, "row", "left").fillna(0, ["taken"])


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _compute_source_targets(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``number``, ``source_size``, ``target`` and ``quota`` (the target in whole words).

    Targets are allocated by water-filling: each is a common level times the source's weight, up to its cap.
    Capping sources in order of exhaustion gives one candidate level per source, and the true level is the highest.
    """
    totals = materialize(
        word_counts.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("count")
        )
    )
    sources = materialize(
        running_totals(
            totals, [], [F.asc_nulls_last("source")], {"number": F.lit(1)}
        ).withColumns(
            {
                "weight": config.weight(F.col("source"), F.col("number")),
                "cap": F.col("source_size") * config.max_epochs,
            }
        )
    )
    budget = sources.agg(F.sum("source_size") * float(config.budget)).scalar()
    candidates = running_totals(
        sources.filter("weight > 0"),
        [],
        [F.desc(F.col("cap") / F.col("weight")), "number"],
        {"open_weight": F.col("weight"), "open_cap": F.col("cap")},
    )
    level = candidates.agg(
        F.max(
            (budget - F.col("open_cap_total") + F.col("open_cap"))
            / F.col("open_weight")
        )
    ).first()[0]
    target = F.least(F.col("weight") * (level or 0.0), F.col("cap").cast("double"))
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    ).drop("weight", "cap")


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``block``, its rank among that source's slots.

    Weights are measured in blocks. The first 2**n van der Corput points, scaled by 2**n, are the
    bit-reversal permutation of the integers below 2**n, so each source gets exactly its block count.
    Slots whose points fall beyond the last source's interval are unused.
    """
    block_counts = sources.filter("quota > 0").select(
        "number", F.ceil(F.col("quota") / block_words).alias("blocks")
    )
    num_bits = max(
        (block_counts.agg(F.sum("blocks")).first()[0] or 0) - 1, 1
    ).bit_length()
    intervals = running_totals(
        block_counts,
        [],
        ["number"],
        {"until": F.col("blocks")},
        F.shiftright("number", 12),
    )
    interval_start = F.col("until") - F.col("blocks")
    bins = F.sequence(
        F.shiftright(interval_start, _CELL_BITS),
        F.shiftright(F.col("until") - 1, _CELL_BITS),
    )

    point = F.conv(F.reverse(F.lpad(F.bin("slot"), num_bits, "0")), 2, 10).cast("long")
    slots = materialize(
        sources.sparkSession.range(1 << num_bits)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", F.shiftright("point", _CELL_BITS))
        .join(
            intervals.withColumn("cell", F.explode(bins)).hint("shuffle_hash"), "cell"
        )
        .filter((F.col("point") >= interval_start) & (F.col("point") < F.col("until")))
        .select("slot", "number")
    )
    ranked = running_totals(
        slots,
        ["number"],
        ["slot"],
        {"rank": F.lit(1)},
        F.shiftright("slot", num_bits // 2),
    )
    return ranked.select("slot", "number", (F.col("rank") - 1).alias("block"))


def _split_into_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Truncate each source's stream at its quota and split its documents into pieces at ``block`` boundaries."""
    epochs = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("source_size")) - 1)
    doc_epochs = documents.filter("size > 0 AND quota > 0").select(
        "row", "doc", "number", "size", "quota", F.explode(epochs).alias("epoch")
    )
    shuffled = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "epoch", "doc")
    )
    stream = running_totals(
        shuffled, ["number"], ["epoch", "lot", "doc", "row"], {"through": F.col("size")}
    )

    start = F.col("through") - F.col("size")
    end = F.least("through", "quota")
    block_start = F.col("block") * config.block_words
    piece_start = F.greatest(start, block_start)
    spanned_blocks = F.sequence(
        F.floor(start / config.block_words), F.floor((end - 1) / config.block_words)
    )
    return (
        stream.filter(start < end)
        .withColumn("block", F.explode(spanned_blocks))
        .select(
            *("number", "block", "row", "doc.doc_id", "epoch"),
            (piece_start - block_start).alias("offset"),
            (piece_start - start).alias("first_word"),
            (F.least(end, block_start + config.block_words) - piece_start).alias(
                "n_words"
            ),
        )
    )


def _materialize_word_counts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    word_count = (
        F.regexp_count(document_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return materialize(
        docs.select(row_id, document_key(), _source(), word_count, *extra_columns)
    )


def _build_mix_plan(word_counts: DataFrame, config: MixConfig) -> MixPlan:
    # Wrap the source in a struct to make the join key null-safe.
    sources = (
        _compute_source_targets(word_counts, config)
        .withColumn("group", F.struct("source"))
        .drop("source")
    )
    keyed_docs = word_counts.withColumn("group", F.struct("source"))
    documents = materialize(salted_join(keyed_docs, sources, ["group"], sizes=sources))
    pieces = _split_into_blocks(documents, config).join(
        _schedule_blocks(sources, config.block_words), ["number", "block"]
    )
    return MixPlan(
        documents.select("row", "doc", "source", "size", "source_size", "target"),
        pieces.select(
            "slot", "offset", "row", "doc_id", "epoch", "first_word", "n_words"
        ),
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of ``docs`` according to ``config``. The input must also have a ``source`` column.

    Every source meets its target to the nearest word. The mix is deterministic for a given input and
    seed, regardless of partitioning. Null counts as a separate source. Null and blank texts have no words
    and are never sampled. Duplicate rows and rows with a null id are treated as ordinary documents.
    """
    return _build_mix_plan(_materialize_word_counts(docs), config)


def mix_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the text for :func:`plan_mix`, one row per block: ``slot``, ``source``, ``n_words`` and ``pieces``.

    A trainer reading blocks in ascending slot order sees the target source proportions from the
    start. Each piece has ``doc_id``, ``epoch`` and ``text``, which preserves the whitespace after each
    word. Only a source's last block can be partial, and a long document spans multiple blocks.
    """
    word_counts = _materialize_word_counts(docs, document_text())
    span = F.struct("slot", "offset", "epoch", "first_word", "n_words")
    doc_spans = (
        _build_mix_plan(word_counts.drop("text"), config)
        .pieces.groupBy("row")
        .agg(F.collect_list(span).alias("cuts"))
    )
    # Each text is shuffled once, however many blocks it spans. The size check ensures its words are extracted only once.
    pieces = (
        word_counts.join(doc_spans.hint("shuffle_hash"), "row")
        .withColumn(
            "words", F.regexp_extract_all("text", F.lit(_WORD_WITH_SPACE_PATTERN), 0)
        )
        .select(
            "doc.doc_id",
            "source",
            "words",
            F.inline_outer(F.when(F.size("words") > 0, F.col("cuts"))),
        )
    )
    words = F.slice(
        "words", F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
    )
    piece = F.struct(
        "doc_id",
        F.col("epoch").cast("int").alias("epoch"),
        F.array_join(words, "").alias("text"),
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "piece")))["piece"]
    return (
        pieces.select("slot", "source", "offset", "n_words", piece.alias("piece"))
        .groupBy("slot", "source")
        .agg(F.sum("n_words").alias("n_words"), sorted_pieces.alias("pieces"))
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row, with all its columns, as many times as :func:`plan_mix` samples it.

    Documents are never split: the one that reaches a source's target is included if at least half of it
    is sampled. Duplicate rows share their sampled words evenly, rounded to whole copies.
    """
    copy_counts = (
        plan_mix(docs, config)
        .usage()
        .filter("size > 0")
        .groupBy(F.struct("doc", "source").alias("key"))
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"))
    )
    keyed_docs = docs.select(
        F.struct(document_key(), _source()).alias("key"), row_struct()
    )
    sampled_docs = keyed_docs.join(
        materialize(copy_counts.filter("copies > 0")).hint("shuffle_hash"), "key"
    )
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")
