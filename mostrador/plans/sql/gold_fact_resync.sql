SELECT report.*, stale_rows + missing_rows > 0 AS rewritten
FROM @monthly_sales_report AS report
JOIN @incremental_drift_by_month AS drift ON report.periodo IS NOT DISTINCT FROM drift.periodo
