import numpy as np
import pyarrow as pa
import pytest

from mostrador.llm.jobs import quality_scores
from mostrador.llm.quality import drop_low_quality, fit_discriminant, score_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    generate_text,
    table,
)

# Synthetic data: low-quality documents are either all caps with exclamation marks or a single repeated word.
HIGH_QUALITY_DOCS = [(i, generate_text(i, 20 + 5 * i) + ".") for i in range(40)]
LOW_QUALITY_DOCS = [
    (
        100 + n,
        (
            generate_text(n, 50 + n).upper().replace(" ", "!! ")
            if n % 2
            else "buy " * (30 + n)
        ),
    )
    for n in range(20)
]
LABELS = [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS[:30]] + [
    (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:14]
]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int64())


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    true_labels = dict(
        read_input_rows(data_root, "labels", "doc_id", "quality", scale="sf0.1")
    )
    scored = (
        quality_scores(spark, str(data_root / "sf0.1")).filter("held_out").collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if true_labels.get(row.doc_id) == label
                ]
            )
            > 0.97
        )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    class_samples = [rng.normal(0, 3, (40, 3)), rng.normal(1, 1, (80, 3))]
    rows = [
        ({"doc_id": i}, point) for i, point in enumerate(np.concatenate(class_samples))
    ]
    features_df = table(
        spark,
        rows,
        doc=pa.struct({"doc_id": pa.int64()}),
        statistics=pa.list_(pa.float64()),
    )
    labels_df = labels(spark, [(i, int(i >= 40)) for i in range(120)])
    model = fit_discriminant(features_df, labels_df, pooling=0.25, ridge=0.2)

    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled = (covariances[0] + 2 * covariances[1]) / 3
    diagonal = np.diag(np.concatenate(class_samples).var(axis=0))
    query_point = np.array([0.5, 2.0, -1.0])
    weights = []
    for samples, covariance in zip(class_samples, covariances, strict=True):
        shrunk_cov = 0.8 * (0.75 * covariance + 0.25 * pooled) + 0.2 * diagonal
        centered = query_point - samples.mean(axis=0)
        density = (
            np.exp(-centered @ np.linalg.solve(shrunk_cov, centered) / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
        weights.append((len(samples) + 1) * density)
    assert model.scores(query_point[None])[0] == pytest.approx(
        weights[1] / sum(weights)
    )


def test_scoring_handles_edge_cases_and_ignores_duplicate_or_invalid_labels(
    spread_spark,
):
    docs = documents(
        spread_spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS
    )
    baseline = score_quality(docs, labels(spread_spark, LABELS)).collect()
    with_dirty_labels = score_quality(
        docs,
        labels(spread_spark, LABELS * 2 + [(None, 0), (35, None), (36, 7), (12345, 1)]),
    ).collect()
    assert len(baseline) == docs.count() and all(
        0 <= row.score <= 1 for row in baseline
    )
    assert sorted(row.score for row in with_dirty_labels) == pytest.approx(
        sorted(row.score for row in baseline)
    )
    assert dict(baseline)[9000] == dict(baseline)[9001]


def test_drop_low_quality_preserves_high_quality_rows(spark):
    docs = documents(
        spark,
        HIGH_QUALITY_DOCS
        + LOW_QUALITY_DOCS
        + [
            HIGH_QUALITY_DOCS[0],
            LOW_QUALITY_DOCS[0],
            (None, HIGH_QUALITY_DOCS[1][1]),
            (None, LOW_QUALITY_DOCS[1][1]),
        ],
    )
    filtered_df = drop_low_quality(docs, labels(spark, LABELS))
    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        text for _, text in HIGH_QUALITY_DOCS + HIGH_QUALITY_DOCS[:2]
    )


@pytest.mark.parametrize(("known", "score"), [([], 0.5), (LABELS[:3], 0.8)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    scores = [
        row.score
        for row in score_quality(
            documents(spark, HIGH_QUALITY_DOCS), labels(spark, known)
        ).collect()
    ]
    assert scores == pytest.approx([score] * len(HIGH_QUALITY_DOCS))


def test_empty_table(spark):
    assert score_quality(documents(spark, []), labels(spark, LABELS)).collect() == []
