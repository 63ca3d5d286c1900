"""Edge-case tests for column expressions. Names, document numbers and corrupted values are synthetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mostrador.functions import months, retail, text
from mostrador.functions.money import money_sum
from mostrador.functions.parsing import parse_date, parse_decimal, parse_integer
from tests.helpers import make_df, make_session


def apply_to_values(spark, column_fn, values, data_type="string") -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert apply_to_values(spark, column_fn, expected, data_type) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark):
    return make_session(spark, {"spark.sql.ansi.enabled": request.param})


def test_parse_integer_accepts_only_ascii_integers_in_range(any_mode):
    valid = {" 7 ": 7, "+5": 5, "-3": -3, "007": 7, "2147483647": 2**31 - 1}
    invalid = [None, "", "x", "3.0", "3000000000", "5\t", "5\n", "５", "1e3", "-"]
    assert_maps(
        any_mode,
        lambda value: parse_integer(value, "int"),
        valid | dict.fromkeys(invalid),
    )


def test_parse_decimal_accepts_only_finite_numbers(any_mode):
    valid = {
        " 12.50 ": 12.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1e2": 100.0,
        "-2.5": -2.5,
        "1" + "0" * 305: 1e305,
    }
    invalid = [
        None,
        "",
        ".",
        "12,50",
        "$ 3.00",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "0x10",
        "1\t",
    ]
    assert_maps(any_mode, parse_decimal, valid | dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.eE \t", max_size=6), min_size=150, max_size=300))
def test_number_parsing_matches_python(spark, values):
    def parse_in_python(value: str, convert):
        try:
            number = convert(value) if "\t" not in value else None
        except ValueError:
            return None
        return number if number is None or math.isfinite(number) else None

    assert_maps(
        spark, parse_integer, {value: parse_in_python(value, int) for value in values}
    )
    assert_maps(
        spark, parse_decimal, {value: parse_in_python(value, float) for value in values}
    )


@pytest.mark.parametrize(
    ("layout", "good", "bad"),
    [
        (
            "yyyy-MM-dd",
            {" 2024-02-29 ": date(2024, 2, 29)},
            [
                "2025-02-29",
                "2025-6-1",
                "2025-06",
                "2025-06-01T00",
                "0000-01-01",
                "NaN",
                "",
                None,
            ],
        ),
        (
            "dd/MM/yyyy",
            {"09/06/2025": date(2025, 6, 9)},
            ["31/02/2025", "1/2/2025", "pendiente"],
        ),
        (
            "dd-MM-yy",
            {"05-03-98": date(2098, 3, 5), "29-02-00": date(2000, 2, 29)},
            ["05-03-1998"],
        ),
    ],
)
def test_parse_date_accepts_only_valid_dates_matching_format(
    any_mode, layout, good, bad
):
    assert_maps(
        any_mode, lambda value: parse_date(value, layout), good | dict.fromkeys(bad)
    )


def test_parse_date_rejects_incomplete_format(spark):
    with pytest.raises(ValueError, match="layout"):
        parse_date("value", "yyyy-MM")


def test_trimming_removes_only_spaces(spark):
    assert_maps(
        spark, text.trim_text, {" a b ": "a b", "a\t": "a\t", "  ": "", None: None}
    )
    assert_maps(spark, text.normalize_code, {" ñandú ": "ÑANDÚ", "": "", None: None})


def test_sentinels_become_null_and_blanks_use_default(spark):
    expected = {"NaN": None, ' "NaN" ': None, "nan": "nan", " x ": "x"}
    assert_maps(
        spark, lambda value: text.null_sentinels(value, ["NaN", '"NaN"']), expected
    )
    assert_maps(
        spark,
        lambda value: text.default_if_blank(value, "?"),
        {None: "?", " ": "?", " Eva ": "Eva"},
    )


def test_proper_case_treats_only_spaces_as_word_boundaries(spark):
    assert_maps(
        spark,
        text.proper_case,
        {" ana-maría o'NEIL": "Ana-maría O'neil", "ÚRSULA  é": "Úrsula  É"},
    )
    assert_maps(
        spark,
        lambda value: text.full_name(F.lit("ana"), value),
        {"ROJAS": "Ana Rojas", None: None},
    )


def test_snake_case_is_consistent_between_python_and_spark(spark):
    expected = {
        "VentaID": "venta_id",
        "precioUnitario": "precio_unitario",
        "IDVenta": "idventa",
        "Linea2Total": "linea2_total",
        "Fecha Orden": "fecha orden",
    }
    assert {name: text.snake_case(name) for name in expected} == expected
    assert_maps(spark, text.snake_case_text, expected)


def test_fold_text_normalizes_accents_case_unicode_form_and_whitespace(spark):
    expected = {
        " LÁMPARA \u00a0ﬁna\t": "lampara fina",
        "La\u0301mpara": "lampara",
        "": "",
        None: None,
    }
    assert_maps(spark, text.fold_text, expected)


def test_customer_codes_split_at_first_and_last_dash(spark):
    assert_maps(
        spark,
        retail.customer_id,
        {"17-4567890": 17, "1-2-3": 1, "77": 77, "x-9": None, "-4": None},
    )
    assert_maps(
        spark,
        retail.customer_document,
        {"17- 45 ": "45", "1-2-3": "3", "77": "77", "8-": ""},
    )


def test_pad_document_zero_pads_and_truncates_only_when_requested(spark):
    assert_maps(
        spark,
        retail.pad_document,
        {"42": "00000042", "": "00000000", "20123456789": "20123456789"},
    )
    assert_maps(
        spark,
        lambda value: retail.pad_document(value, truncate=True),
        {"20123456789": "20123456"},
    )


def test_documents_are_classified_by_length_and_prefix(spark):
    document_types = {"0000004x": "DNI", "10123456789": "RUC10", "20123456789": "RUC20"}
    assert_maps(
        spark,
        retail.classify_document,
        document_types | dict.fromkeys(["30123456789", "123456789", None]),
    )


def test_store_from_file_returns_name_before_first_dot(spark):
    assert_maps(
        spark,
        retail.store_from_file,
        {"Plaza Sur.v2.csv": "Plaza Sur", "a+b": "a+b", ".csv": ""},
    )


def test_shipping_days_is_null_unless_shipped(spark):
    def shipping_days_for(status):
        return retail.shipping_days(
            status, F.lit(date(2025, 1, 1)), F.lit(date(2025, 1, 3))
        )

    assert_maps(spark, shipping_days_for, {5: -2, 4: None, None: None}, "int")


def test_shipping_band_boundaries(spark):
    fast = "[0 - 3 días]"
    medium = "[4 - 7 días]"
    slow = "[más de 8 días]"
    bands = {-1: fast, 3: fast, 4: medium, 7: medium, 8: slow, None: None}
    assert_maps(spark, retail.shipping_band, bands, "int")


def test_trailing_months_cross_year_boundary():
    expected = [date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1)]
    assert months.trailing_months(date(2025, 1, 31), 3) == expected


@pytest.mark.parametrize(
    "listed", [[], [None], [date(2025, 1, 1)], [date(2025, 1, 1), None]]
)
def test_in_months_is_null_safe(spark, listed):
    expected = {
        month: month in listed for month in (date(2025, 1, 1), date(2025, 2, 1), None)
    }
    assert_maps(spark, lambda value: months.in_months(value, listed), expected, "date")


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    amounts = [
        (rng.randrange(200), Decimal(rng.randrange(-(10**7), 10**8)) / 1000)
        for _ in range(4000)
    ]
    df = make_df(
        spark,
        [*((key, float(amount)) for key, amount in amounts), (-1, None)],
        "k int, v double",
    )
    expected = {
        key: float(
            sum(v for k, v in amounts if k == key).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        for key, _ in amounts
    }
    sums_df = df.repartition(partitions).groupBy("k").agg(money_sum("v"))
    assert dict(sums_df.collect()) == expected | {-1: None}
