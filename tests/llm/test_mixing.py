import re
from collections import Counter, defaultdict

import pytest

from mostrador.llm.mixing import MixConfig, mix_blocks, mix_documents, plan_mix
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

SOURCES = ["Z", "a", "b", "é", "Ａ", "😀", None]
COUNTS = [4, 400, 60, 45, 10, 30, 70]
ROWS = [
    (1000 * source_index + i, generate_text(i, 5 + i % 37), source)
    for source_index, (source, count) in enumerate(zip(SOURCES, COUNTS, strict=True))
    for i in range(count)
] + [
    (-1, None, "void"),
    (-2, " ", "a"),
    (None, "no id", "a"),
    (-3, "twice over", "b"),
    (-3, "twice over", "b"),
]
RECIPE = MixConfig((5, 2, 1), block_words=16)


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in capped and words_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, words_per_weight * weights[source])
                for source in sources
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spread_spark):
    plan = plan_mix(documents(spread_spark, ROWS), RECIPE)
    return plan.usage().collect(), plan.pieces.orderBy("slot", "offset").collect()


def test_each_source_meets_its_capped_target(mix):
    usage = mix[0]
    targets = brute_force_targets(ROWS)
    sampled_words = Counter()
    assert len(usage) == len(ROWS)
    for row in usage:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_and_every_prefix_preserves_source_proportions(mix):
    usage, pieces = mix
    source_by_row = {row.row: row.source for row in usage}
    targets = brute_force_targets(ROWS)
    words_by_slot = Counter()
    words_by_source = Counter()
    for piece in pieces:
        assert piece.offset == words_by_slot[piece.slot]
        words_by_slot[piece.slot] += piece.n_words
        words_by_source[source_by_row[piece.row]] += piece.n_words
        progress = words_by_source.total() / sum(targets.values())
        assert all(
            abs(words_by_source[s] - progress * target) < 6 * RECIPE.block_words
            for s, target in targets.items()
        )
    assert sum(
        n_words != RECIPE.block_words for n_words in words_by_slot.values()
    ) <= len(SOURCES)


def test_plan_is_deterministic_regardless_of_input_partitioning(spark, mix):
    def to_tuples(pieces):
        return [
            (piece.slot, piece.offset, piece.doc_id, piece.first_word, piece.n_words)
            for piece in pieces
        ]

    rerun_df = plan_mix(
        documents(spark, ROWS[::-1]).repartition(3), RECIPE
    ).pieces.orderBy("slot", "offset")
    assert to_tuples(rerun_df.collect()) == to_tuples(mix[1])


def test_block_contents_match_plan(spark):
    edge_cases = [(9100 + i, text, None) for i, (_, text) in enumerate(EDGE_CASE_ROWS)]
    rows = [*ROWS, *edge_cases, (-4, " two\n\nlines\t", "Z")]
    config = MixConfig((5, 2, 1), block_words=100)
    words_by_doc = {
        doc_id: re.findall("[^ \t-\r]+[ \t-\r]*", text or "")
        for doc_id, text, _ in rows
    }
    source_by_doc = {doc_id: source for doc_id, _, source in rows}
    expected = defaultdict(list)
    for piece in (
        plan_mix(documents(spark, rows), config).pieces.orderBy("offset").collect()
    ):
        text = "".join(
            words_by_doc[piece.doc_id][
                piece.first_word : piece.first_word + piece.n_words
            ]
        )
        expected[piece.slot, source_by_doc[piece.doc_id]].append(
            (piece.doc_id, piece.epoch, text)
        )

    blocks = mix_blocks(documents(spark, rows), config).collect()
    assert {(block.slot, block.source): block.pieces for block in blocks} == expected
    assert all(
        block.n_words == sum(len(piece.text.encode().split()) for piece in block.pieces)
        for block in blocks
    )


def test_named_weights_upsample_or_exclude_rows(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + [(1, "left out", "other")]
    docs = documents(spark, rows)
    mixed_df = mix_documents(
        docs, MixConfig({None: 1, "absent": 4}, budget=5, max_epochs=2)
    )
    assert mixed_df.columns == docs.columns
    non_blank_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    assert Counter(row[:2] for row in mixed_df.collect()) == Counter(non_blank_rows * 2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    usage = plan_mix(documents(spark, rows), RECIPE).usage().collect()
    assert [(row.target, row.taken) for row in usage] == [(0.0, 0)] * len(rows)
    assert mix_blocks(documents(spark, rows), RECIPE).collect() == []
