"""Validate sketch-based estimates and the audit sample against exact results from DuckDB."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil

from mostrador.reports import jobs
from tests.helpers import assert_same_rows, parametrize_job, query_duckdb, to_tuples

INVOICES_SQL = """
    SELECT periodo, tipo_compra, factura, count(*) AS line_count,
           round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS amount
    FROM fact GROUP BY ALL
"""


def assert_estimates(result, exact_rows: list[tuple], num_exact_columns: int) -> None:
    """Assert that the leading columns match exactly and the rest are within 5% or 2, whichever is larger."""
    expected = {row[:num_exact_columns]: row[num_exact_columns:] for row in exact_rows}
    estimated = {
        row[:num_exact_columns]: row[num_exact_columns:] for row in to_tuples(result)
    }
    assert estimated.keys() == expected.keys()
    for key, counts in expected.items():
        for estimate, count in zip(estimated[key], counts, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count), key


@parametrize_job(jobs.approx_monthly_counts, "large", "awkward")
def test_monthly_distinct_counts(job, folder, result, folders):
    exact_sql = """
        SELECT periodo, count(*),
               count(DISTINCT factura), count(DISTINCT cliente_id), count(DISTINCT producto)
        FROM fact GROUP BY ALL
    """
    assert_estimates(
        result, query_duckdb(folders[folder], exact_sql, fact="named_fact"), 2
    )


@parametrize_job(jobs.approx_window_customers, "large", "awkward")
def test_window_counts_deduplicate_customers_across_months(
    job, folder, result, folders
):
    exact_sql = """
        , known AS (FROM purchases WHERE cliente_id IS NOT NULL AND periodo IS NOT NULL)
        SELECT m.departamento, m.periodo, count(*) FILTER (p.periodo = m.periodo),
               count(DISTINCT cliente_id) FILTER (p.periodo >= m.periodo - INTERVAL 2 MONTH),
               count(DISTINCT cliente_id)
        FROM (SELECT DISTINCT departamento, periodo FROM known) m
        JOIN known p ON p.departamento IS NOT DISTINCT FROM m.departamento AND p.periodo <= m.periodo
        GROUP BY ALL
    """
    assert_estimates(
        result,
        query_duckdb(folders[folder], exact_sql, purchases="silver_purchases_full"),
        3,
    )


@parametrize_job(jobs.approx_invoice_quantiles, "large", "awkward")
def test_quantiles_are_observed_amounts_within_rank_tolerance(
    job, folder, result, folders
):
    exact_sql = f"""
        SELECT periodo, tipo_compra, list(amount ORDER BY amount)
        FROM ({INVOICES_SQL}) WHERE amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {
        row[:2]: row[2]
        for row in query_duckdb(folders[folder], exact_sql, fact="named_fact")
    }
    assert result.num_rows == len(amounts_by_group)
    for month, channel, count, *quantiles in to_tuples(result):
        amounts = amounts_by_group[month, channel]
        assert count == len(amounts)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


@parametrize_job(jobs.approx_dominant_keys, "large", "awkward")
def test_dominant_keys_include_all_heavy_hitters_and_no_rare_keys(
    job, folder, result, folders
):
    exact_sql = """
        SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM (SELECT 'producto' AS name, producto AS value FROM lines
              UNION ALL SELECT 'cliente_id', cliente_id::VARCHAR FROM purchases)
        WHERE value IS NOT NULL GROUP BY name, value
    """
    estimates = {row[:2]: row[2:] for row in to_tuples(result)}
    for column, value, exact_count, total in query_duckdb(
        folders[folder],
        exact_sql,
        lines="named_lines",
        purchases="silver_purchases_full",
    ):
        if (column, value) in estimates:
            estimate, reported_total = estimates.pop((column, value))
            assert reported_total == total
            assert exact_count >= 0.005 * total >= abs(estimate - exact_count)
        else:
            assert exact_count < 0.01 * total
    assert not estimates


@parametrize_job(jobs.invoice_audit_sample, "large", "awkward")
def test_sample_selects_complete_invoices_proportionally_per_stratum(
    job, folder, result, folders
):
    exact_sql = f"""
        SELECT periodo, tipo_compra, factura, count(*) OVER (PARTITION BY periodo, tipo_compra),
               line_count, amount
        FROM ({INVOICES_SQL})
    """
    invoices = {
        row[:3]: row
        for row in query_duckdb(folders[folder], exact_sql, fact="named_fact")
    }
    sampled_keys = {row[:3] for row in to_tuples(result)}
    assert_same_rows(to_tuples(result), [invoices[key] for key in sampled_keys])
    assert Counter(key[:2] for key in sampled_keys) == {
        row[:2]: ceil(row[3] / 50) for row in invoices.values()
    }


@parametrize_job(jobs.invoice_audit_sample, "given")
def test_sample_is_independent_of_partitioning(
    job, folder, result, folders, spread_spark
):
    assert_same_rows(
        to_tuples(result), to_tuples(job(spread_spark, folders[folder]).toArrow())
    )
