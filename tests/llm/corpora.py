"""Small synthetic corpora for tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "row",
        "key",
        "data",
        "digest",
        "count",
        "size",
        "words",
        "spans",
        "start",
        "score",
        "kept",
        "node",
    ),
    *(
        "number",
        "copies",
        "lines",
        "tag",
        "suspect",
        "_candidate",
        "_page",
        "_salt",
        "quality",
        "item_id",
        "a.b",
    ),
)


def generate_text(seed, num_words: int) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfgklmnprstaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def table(spark, rows, **column_types):
    schema = pa.schema(column_types.items())
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row, strict=True)) for row in rows], schema
        )
    )


def with_conflicting_columns(df):
    """Add ``CONFLICTING_COLUMNS`` and a map column, a type that Spark can neither hash nor compare."""
    metadata = F.create_map(F.lit("licence"), F.lit("none")).alias("metadata")
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS), metadata
    )


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, plus conflicting columns."""
    rows = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


# Nulls, blanks, a very long text, a very long word, duplicate rows, and an id with two different texts.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\v\f"),
    (9003, generate_text("long", 40_000)),
    (9004, "z" * 70_000),
    (9005, generate_text("repeated", 60)),
    (9005, generate_text("repeated", 60)),
    (9006, generate_text("reused id", 50)),
    (9006, generate_text("other text", 50)),
    (None, generate_text("nameless", 50)),
    (None, generate_text("nameless too", 50)),
    (None, None),
    (-7, "Ñandú İSTANBUL ß 😀 a b c \x00 end"),
    (2**62, "solitary"),
]


def has_same_rows(df, expected) -> bool:
    actual, expected = Counter(map(repr, map(tuple, df.collect()))), Counter(
        map(repr, expected)
    )
    unexpected, missing = (
        [row[:300] for row in rows][:5]
        for rows in (actual - expected, expected - actual)
    )
    assert (
        not unexpected and not missing
    ), f"unexpected rows {unexpected}, missing rows {missing}"
    return True


def read_input_rows(
    data_root, table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    arrow_table = pq.read_table(data_root / scale / f"{table_name}.parquet")
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def find_true_runs(flags) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each maximal run of true values."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(padded) - 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
