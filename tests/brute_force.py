"""Python reference implementations of logic SQL cannot express: landing file parsing, clustering and scoring."""

import csv
import json
import re
import unicodedata
from collections.abc import Hashable, Iterable
from dataclasses import dataclass, field
from pathlib import PurePosixPath

import pandas as pd
import pyarrow.parquet as pq


@dataclass
class LandedFile:
    """A parsed landing file. ``feed`` is None if loads ignore it; ``records`` is None if parsing fails."""

    path: str
    delivery: int
    feed: str | None
    names: list[str] = field(default_factory=list)
    records: list[dict] | None = field(default_factory=list)
    widths: list[int] = field(default_factory=list)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def _to_snake_case(name: str) -> str:
    chars = (
        (
            f"_{char}"
            if char.isupper() and (prev_char.islower() or prev_char.isdigit())
            else char
        )
        for prev_char, char in zip(" " + name, name, strict=False)
    )
    return "".join(chars).lower()


def _read_csv(file: LandedFile, content: str, separator: str) -> None:
    lines = [
        line for line in re.split(r"\r?\n", content.removeprefix("\ufeff")) if line
    ]
    header, *rows = list(csv.reader(lines, delimiter=separator)) or [[]]
    file.names = [_to_snake_case(name) for name in header]
    file.widths = [len(row) for row in rows]
    file.records = [
        {name: value or None for name, value in zip(file.names, row, strict=False)}
        for row in rows
    ]


def _read_json(file: LandedFile, content: str) -> None:
    try:
        parsed = json.loads(
            content.removeprefix("\ufeff"),
            parse_int=str,
            parse_float=str,
            parse_constant=str,
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, list) or not all(
        isinstance(record, dict) for record in parsed
    ):
        file.records = None
        return
    file.records = [
        {
            _to_snake_case(key): json.dumps(value) if isinstance(value, bool) else value
            for key, value in record.items()
        }
        for record in parsed
    ]
    file.names = sorted({name for record in file.records for name in record})


def read_landed_files(data_dir: str) -> list[LandedFile]:
    files = []
    for row in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist():
        file = LandedFile(row["path"], row["delivery"], None)
        path = PurePosixPath("/" + row["path"])
        if path.match("/*/compras/Presencial*.csv"):
            file.feed = "Presencial"
            _read_csv(file, row["content"], ";")
        elif path.match("/*/compras/Online*.json"):
            file.feed = "Online"
            _read_json(file, row["content"])
        elif path.match("/*/detalles/*.csv"):
            file.feed = "detalles"
            _read_csv(file, row["content"], "|")
        files.append(file)
    return files


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def normalize_name(name: str) -> str:
    base_chars = (
        c
        for c in unicodedata.normalize("NFKD", name)
        if not unicodedata.category(c).startswith("M")
    )
    return " ".join("".join(base_chars).lower().split())


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    mismatch_index = next(
        (
            i
            for i, pair in enumerate(zip(shorter, longer, strict=False))
            if pair[0] != pair[1]
        ),
        None,
    )
    if mismatch_index is None:
        return len(longer) - len(shorter) <= 1
    return longer[mismatch_index + 1 :] in (
        shorter[mismatch_index:],
        shorter[mismatch_index + 1 :],
    )


def area_under_curve(labels_and_scores: list[tuple[bool, float]]) -> float:
    """Compute ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    scores_pdf = pd.DataFrame(labels_and_scores, columns=["label", "score"])
    num_positives = scores_pdf.label.sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.label].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(scores_pdf) - num_positives)
    )
