"""Parsing and validation of load parameters: the load mode and load date."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.months import month_number, month_start, trailing_months
from mostrador.operators.joins import adaptive_skew_join

FULL_MODE = "historico"
INCREMENTAL = "incremental"

# Defaults for omitted request parameters.
DEFAULT_MODE = INCREMENTAL
DEFAULT_LOAD_DATE = "2025-06-30"

WINDOW_MONTHS = 3

_DATE_PATTERN = r"(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_ALL_MONTHS = -1


@dataclass(frozen=True)
class LoadRequest:
    """Load parameters. A full load rebuilds everything; an incremental load merges and reprocesses only ``months``."""

    mode: str
    load_date: date
    window_months: int = WINDOW_MONTHS

    @classmethod
    def parse(
        cls,
        mode: str | None = None,
        load_date: str | None = None,
        window_months: int = WINDOW_MONTHS,
    ) -> "LoadRequest":
        """Parse user-supplied parameters. An invalid date raises ``ValueError`` in either mode."""
        normalized_mode = (DEFAULT_MODE if mode is None else mode).strip().lower()
        if normalized_mode not in (FULL_MODE, INCREMENTAL):
            raise ValueError(
                f"unknown load mode {mode!r}; use Historico or Incremental"
            )
        date_match = re.fullmatch(
            _DATE_PATTERN,
            (DEFAULT_LOAD_DATE if load_date is None else load_date).strip(),
        )
        if not date_match:
            raise ValueError(f"load date {load_date!r} is not year-month-day")
        if window_months < 1:
            raise ValueError("the window needs at least one month")
        return cls(normalized_mode, date(*map(int, date_match.groups())), window_months)

    @property
    def is_full(self) -> bool:
        return self.mode == FULL_MODE

    @property
    def months(self) -> list[date]:
        return trailing_months(self.load_date, self.window_months)


def _normalize_parameter(name: str, default: str) -> Column:
    return F.regexp_replace(F.coalesce(name, F.lit(default)), r"(?U)\A\s+|\s+\z", "")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each row's ``tipo_carga`` and ``fecha_carga`` with the same rules as :meth:`LoadRequest.parse`."""
    mode = F.lower(_normalize_parameter("tipo_carga", DEFAULT_MODE))
    date_string = _normalize_parameter("fecha_carga", DEFAULT_LOAD_DATE)
    load_date = F.when(
        date_string.rlike(rf"\A{_DATE_PATTERN}\z"), date_string.try_cast("date")
    )
    validation_status = (
        F.when(~mode.isin(FULL_MODE, INCREMENTAL), "bad_mode")
        .when(load_date.isNull(), "bad_date")
        .otherwise("ok")
    )
    load_mode = F.when(validation_status == "ok", mode)
    last_month = F.when(load_mode == INCREMENTAL, month_start(load_date))
    return requests.select(
        "request_id",
        validation_status.alias("verdict"),
        load_mode.alias("load_mode"),
        F.add_months(last_month, 1 - WINDOW_MONTHS).alias("first_month"),
        last_month.alias("last_month"),
    )


def add_request_row_counts(
    requests: DataFrame, purchases: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add the number of purchases and fact rows that each valid request would process."""
    line_counts = lines.groupBy("factura").agg(F.count("*").alias("line_count"))
    monthly_counts = (
        adaptive_skew_join(
            purchases.select("factura", "periodo"), line_counts, ["factura"], "left"
        )
        .rollup(month_number("periodo").alias("month"))
        .agg(
            F.when(F.grouping_id() == 1, _ALL_MONTHS).alias("everything"),
            F.count("*").alias("purchases"),
            F.sum("line_count").alias("facts"),
        )
        .select(F.coalesce("everything", "month").alias("month"), "purchases", "facts")
    )
    validated = validate_requests(requests)
    months = F.when(
        F.col("load_mode") == FULL_MODE, F.array(F.lit(_ALL_MONTHS))
    ).otherwise(F.sequence(month_number("first_month"), month_number("last_month")))

    def sum_if_valid(count_column: str) -> Column:
        return F.when(
            F.col("verdict") == "ok", F.coalesce(F.sum(count_column), F.lit(0))
        )

    return (
        adaptive_skew_join(
            validated.withColumn("month", F.explode_outer(months)),
            monthly_counts,
            ["month"],
            "left",
        )
        .groupBy(*validated.columns)
        .agg(
            sum_if_valid("purchases").alias("purchase_rows"),
            sum_if_valid("facts").alias("fact_rows"),
        )
    )
