"""Test landing file readers against a pure-Python reference. Files written here contain synthetic data."""

import json
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from mostrador.plans import bronze
from mostrador.plans import jobs as loads
from mostrador.quality import jobs as audits
from mostrador.quality.files import delivery_volumes, file_audit, header_drift
from mostrador.schemas import (
    LINE_FIELDS,
    LINE_TEXT_SCHEMA,
    PURCHASE_FIELDS,
    PURCHASE_TEXT_SCHEMA,
)
from mostrador.sources.delimited import read_delimited
from mostrador.sources.json_arrays import read_json_arrays
from mostrador.sources.landing import (
    split_archive_files,
    read_folder_parts,
    unpack_files,
)
from mostrador.streaming import jobs as streaming
from tests import made_up
from tests.brute_force import read_landed_files
from tests.helpers import (
    LOAD_TIMESTAMP,
    assert_same_rows,
    parametrize_job,
    make_df,
    query_duckdb,
    collect_sorted_rows,
    make_session,
    to_tuples,
)

ARCHIVE_SCHEMA = "path string, delivery int, content string"


def read_delivery_records(folder: str, delivery: int) -> dict[str, list[dict]]:
    """Return the records of one delivery, grouped by target bronze table."""
    tables = {"bronze_compras": [], "bronze_detalles": []}
    for file in read_landed_files(folder):
        if file.delivery == delivery and file.records:
            table, source_metadata = (
                ("bronze_detalles", {"nombre_archivo": file.name})
                if file.feed == "detalles"
                else ("bronze_compras", {"tipo_compra": file.feed})
            )
            tables[table] += [
                record | source_metadata | {"fecha_carga": LOAD_TIMESTAMP}
                for record in file.records
            ]
    return tables


def count_records(records: list[dict], columns) -> Counter:
    return Counter(tuple(map(record.get, columns)) for record in records)


def write_deliveries_as_extracts(folder: str, output_dir) -> str:
    """Write the two deliveries as the previous and current extracts and return the data folder."""
    tables = {
        f"{name.removeprefix('bronze_')}_{suffix}": records
        for delivery, suffix in ((1, "prev"), (2, "raw"))
        for name, records in read_delivery_records(folder, delivery).items()
    }
    return made_up.write_folder(output_dir, tables)


@parametrize_job(loads.bronze_purchases_ingest, "given", "awkward")
def test_purchase_ingest_matches_source_records(job, folder, result, folders):
    assert result.column_names == list(PURCHASE_TEXT_SCHEMA)
    assert Counter(to_tuples(result)) == count_records(
        read_delivery_records(folders[folder], 2)["bronze_compras"],
        PURCHASE_TEXT_SCHEMA,
    )


@parametrize_job(loads.bronze_lines_ingest, "given", "awkward")
def test_line_ingest_uses_per_file_headers(job, folder, result, folders):
    assert result.column_names == list(LINE_TEXT_SCHEMA)
    assert Counter(to_tuples(result)) == count_records(
        read_delivery_records(folders[folder], 2)["bronze_detalles"], LINE_TEXT_SCHEMA
    )


@parametrize_job(streaming.stream_landing_lines, "given", "awkward")
def test_stream_reads_each_file_exactly_once(job, folder, result, folders):
    records = [
        record | {"delivery": delivery}
        for delivery in (1, 2)
        for record in read_delivery_records(folders[folder], delivery)[
            "bronze_detalles"
        ]
    ]
    assert Counter(to_tuples(result)) == count_records(
        records, ["delivery", *LINE_TEXT_SCHEMA]
    )


@parametrize_job(loads.bronze_refresh, "given", "awkward")
def test_bronze_refresh_overwrites_rows_and_schema(job, folder, result, folders):
    columns = {
        "bronze_compras": set(PURCHASE_TEXT_SCHEMA),
        "bronze_detalles": set(LINE_TEXT_SCHEMA),
    }
    for file in read_landed_files(folders[folder]):
        if file.delivery == 2:
            columns[
                "bronze_detalles" if file.feed == "detalles" else "bronze_compras"
            ].update(file.names)
    assert sorted(to_tuples(result)) == sorted(
        (
            table,
            column,
            len(records),
            sum(record.get(column) is not None for record in records),
        )
        for table, records in read_delivery_records(folders[folder], 2).items()
        for column in columns[table] | {"fecha_carga"}
    )


@parametrize_job(loads.full_load, "given", "awkward")
def test_full_load_from_files_reports_monthly_sales(
    job, folder, result, folders, tmp_path
):
    extracts_dir = write_deliveries_as_extracts(folders[folder], tmp_path)
    query = "FROM report ORDER BY periodo NULLS FIRST"
    assert to_tuples(result) == query_duckdb(
        extracts_dir, query, report="monthly_sales_report"
    )


@parametrize_job(loads.incremental_load, "given", "awkward")
def test_incremental_load_from_files_reports_merged_sales(
    job, folder, result, folders, tmp_path
):
    extracts_dir = write_deliveries_as_extracts(folders[folder], tmp_path)
    expected = query_duckdb(
        extracts_dir,
        "SELECT * EXCLUDE refreshed FROM report",
        report="monthly_report_refresh",
    )
    assert_same_rows(to_tuples(result), expected)


@parametrize_job(audits.landing_file_audit, "given", "awkward")
def test_file_audit_reports_every_file(job, folder, result, folders):
    def get_expected_outcome(file) -> str:
        if file.feed is None:
            return "ignored"
        return (
            "unreadable"
            if file.records is None
            else "loaded" if file.records else "empty"
        )

    assert sorted(to_tuples(result)) == sorted(
        (
            file.path,
            file.delivery,
            get_expected_outcome(file),
            len(file.records or []),
            sum(field_count < len(file.names) for field_count in file.widths),
            sum(field_count > len(file.names) for field_count in file.widths),
        )
        for file in read_landed_files(folders[folder])
    )


@parametrize_job(audits.delivery_volume_check, "given", "awkward")
def test_volume_check_compares_each_source_with_previous_delivery(
    job, folder, result, folders
):
    def count_records_by_source(delivery: int) -> Counter:
        tables = read_delivery_records(folders[folder], delivery)
        channels = [
            ("compras", record["tipo_compra"]) for record in tables["bronze_compras"]
        ]
        stores = [
            ("detalles", record["nombre_archivo"].split(".")[0])
            for record in tables["bronze_detalles"]
        ]
        return Counter(channels + stores)

    assert set(result["delivery"].to_pylist()) == {2}
    for delivery, column in ((1, "previous_records"), (2, "record_count")):
        counts = {
            (feed, source): count
            for feed, source, count in to_tuples(result, ["feed", "source", column])
        }
        assert Counter(counts) == count_records_by_source(delivery)


def test_volume_check_flags_volume_drops_and_missing_sources(spark):
    row_counts_by_store = {
        "Igual": (20, 20),
        "Menos": (200, 199),
        "Cerrada": (5, None),
        "Nueva": (None, 5),
    }
    files = [
        (
            f"d{delivery}/detalles/{store}.csv",
            delivery,
            "Factura\n" + "B-1\n" * row_count,
        )
        for store, row_counts in row_counts_by_store.items()
        for delivery, row_count in enumerate(row_counts, 1)
        if row_count
    ]
    files += [
        ("d1/compras/Online.json", 1, "[{}]"),
        ("d2/compras/Online.json", 2, "[{}"),
    ]
    volumes_df = delivery_volumes(
        split_archive_files(make_df(spark, files, ARCHIVE_SCHEMA))
    )
    assert collect_sorted_rows(
        volumes_df,
        "source",
        "file_count",
        "unreadable_files",
        "lost_records",
        "verdict",
    ) == [
        ("Cerrada", 0, 0, 5, "missing"),
        ("Igual", 1, 0, 0, "ok"),
        ("Menos", 1, 0, 1, "shrunk"),
        ("Nueva", 1, 0, 0, "new"),
        ("Online", 1, 1, 1, "missing"),
    ]


@parametrize_job(audits.landing_header_drift, "given", "awkward")
def test_header_drift_compares_headers_with_expected_schema(
    job, folder, result, folders
):
    feeds = {
        "Presencial": ("compras", PURCHASE_FIELDS),
        "detalles": ("detalles", LINE_FIELDS),
    }
    layout_counts = Counter(
        (file.delivery, *feeds[file.feed], tuple(file.names))
        for file in read_landed_files(folders[folder])
        if file.feed in feeds and file.names
    )
    assert sorted(to_tuples(result)) == sorted(
        (
            delivery,
            feed,
            ",".join(names),
            count,
            ",".join(sorted(set(expected) - set(names))),
            ",".join(sorted(set(names) - set(expected))),
            [name for name in names if name in expected]
            != [name for name in expected if name in names],
        )
        for (delivery, feed, expected, names), count in layout_counts.items()
    )


def test_large_delimited_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "B|A\n" + "".join(f"b{n}|a{n}\n" for n in range(3000))
    )
    (tmp_path / "small.csv").write_text("A|B\nA|B\n")
    df = read_delimited(
        make_session(spark, {"spark.sql.files.maxPartitionBytes": "4k"}),
        str(tmp_path),
        "|",
    )
    assert df.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(df, "a", "b") == sorted(
        [("A", "B"), *((f"a{n}", f"b{n}") for n in range(3000))]
    )


def test_json_values_preserve_source_text(spark, tmp_path):
    values = ["1.50", "-0", "1E+2", "NaN", "true", "12345678901234567890"]
    values += ['{"x": 1.50}', '[1.0,\n\t{"y": [NaN, "}\\"\\u00f1"]}, {}]', "[ ]"]
    objects = [f'{{"Valor": {value}}}' for value in values] + [
        '{"valor": "\\u00f1 1.0"}',
        '{"Valor": ""}',
        "{}",
    ]
    (tmp_path / "one.json").write_text("[" + ",\n".join(objects) + "]")
    actual = [value for (value,) in read_json_arrays(spark, str(tmp_path)).collect()]
    assert Counter(actual) == Counter([*values, "ñ 1.0", "", None])


def test_split_json_read_loads_valid_files_and_skips_malformed_files(spark, tmp_path):
    def make_objects(name: str) -> list[dict]:
        return [{"Archivo": name, "Texto": f'{n} }}], \\"{{['} for n in range(150)]

    def make_json_lines(name: str) -> list[str]:
        return list(map(json.dumps, make_objects(name)))

    valid_files = {
        "indented": "\ufeff"
        + json.dumps(make_objects("indented"), indent=2).replace("\n", "\r\n"),
        "by_line": "[" + ",\n".join(make_json_lines("by_line")) + "]\n\n",
        "comma_first": "[\n" + "\n,".join(make_json_lines("comma_first")) + "\n]",
        "one_line": json.dumps(make_objects("one_line")),
    }
    malformed_files = {
        "cut": "[\n" + ",\n".join(make_json_lines("cut")),
        "no_commas": "[\n" + "\n".join(make_json_lines("no_commas")) + "\n]",
        "scalar": "[\n" + ",\n".join([*make_json_lines("scalar"), "null"]) + "\n]",
        "wrapped": json.dumps({"Ventas": make_objects("wrapped")}, indent=2),
    }
    for name, content in (
        valid_files | malformed_files | {"small": '[{"Archivo": "small"}]'}
    ).items():
        (tmp_path / f"{name}.json").write_bytes(content.encode())
    session = make_session(spark, {"spark.sql.files.maxPartitionBytes": "4k"})
    df = read_json_arrays(session, str(tmp_path))
    assert df.columns == ["archivo", "texto"]
    expected = [
        tuple(obj.values()) for name in valid_files for obj in make_objects(name)
    ]
    assert Counter(map(tuple, df.collect())) == Counter([*expected, ("small", None)])


def test_promotion_column_is_null_when_missing_from_all_files(spark, tmp_path):
    (tmp_path / "detalles").mkdir()
    (tmp_path / "detalles" / "San Luis.csv").write_text("DetalleID|Factura\n1|B-1\n")
    lines_df = bronze.bronze_lines(spark, str(tmp_path))
    assert collect_sorted_rows(
        lines_df, "detalle_id", "oferta_id", "nombre_archivo"
    ) == [("1", None, "San Luis.csv")]


def test_json_objects_sharing_lines_are_distributed_across_partitions(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        "[{\n" + "\n}, {\n".join(f'"N": {n}' for n in range(3000)) + "\n}]"
    )
    df = read_json_arrays(
        make_session(spark, {"spark.sql.files.maxPartitionBytes": "4k"}), str(tmp_path)
    )
    rows_per_partition = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 3000 and max(rows_per_partition) < 600


def parsed_objects(text: str) -> list[dict] | None:
    try:
        objects = json.loads(text)
    except ValueError:
        return None
    return (
        objects
        if isinstance(objects, list) and all(isinstance(obj, dict) for obj in objects)
        else None
    )


MALFORMED_ARRAYS = [
    '[{"f":"a"}]\n[{"f":"b"}]',
    '[{"f":"a"}] junk ]',
    '[\n{"f":"a"}\n{"f":"b"},\n]',
]
MALFORMED_ARRAYS += ["[{}]}", "", "[{1.5:2}]", '[{"f":01.5}]']
TEXTS = st.text('{}[],:"\\ \n1añ', max_size=5)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | TEXTS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(TEXTS, children, max_size=2),
    max_leaves=4,
)
ARRAYS = st.lists(st.dictionaries(st.sampled_from("fg"), VALUES), max_size=3)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=["generate"],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ARRAYS, min_size=30, max_size=30))
def test_loader_and_audit_match_reference_json_parser(spark, tmp_path_factory, arrays):
    """Each array is also fuzzed by inserting, replacing or deleting a single character."""
    rng = random.Random(0)
    texts = list(MALFORMED_ARRAYS)
    for array in arrays:
        text = json.dumps(array, indent=rng.choice([None, 1]), ensure_ascii=False)
        edits = [
            (
                rng.randrange(len(text)),
                rng.choice(["", *'{}[],:"\\0.x\n']),
                rng.randrange(2),
            )
            for _ in range(7)
        ]
        texts += [
            text,
            *(
                text[:pos] + replacement + text[pos + delete_count :]
                for pos, replacement, delete_count in edits
            ),
        ]
    root = tmp_path_factory.mktemp("json")
    (folder := root / "d" / "compras").mkdir(parents=True)
    for index, text in enumerate(texts):
        (folder / f"Online{index:04d}.json").write_text(text)

    session = make_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.maxPartitionNum": "8",
        },
    )
    expected = list(map(parsed_objects, texts))
    audit_rows = collect_sorted_rows(
        file_audit(read_folder_parts(session, str(root))),
        "path",
        "outcome",
        "record_count",
    )
    for text, objects, (_, outcome, count) in zip(
        texts, expected, audit_rows, strict=True
    ):
        assert (outcome == "unreadable", count) == (
            objects is None,
            len(objects or []),
        ), text
    assert read_json_arrays(spark, str(folder)).count() == sum(
        len(objects or []) for objects in expected
    )


def test_loader_and_audits_agree_on_blank_lines_and_hidden_files(spark, tmp_path):
    files = [
        (
            "2025-05-15/detalles/_Outlet 1%.csv",
            1,
            "\ufeff\r\n \nFactura|Producto\n\t\nB-1|ñ\rB-2\n",
        ),
        ("2025-05-15/detalles/.a+b.csv", 1, "Factura|Producto\nB-3|x"),
        ("2025-05-15/detalles/Empty.csv", 1, ""),
        ("2025-06-30/compras/x[1].json", 2, "[]"),
    ]
    archive_df = make_df(spark, files, ARCHIVE_SCHEMA)
    unpack_files(archive_df, str(tmp_path))
    loaded_rows = collect_sorted_rows(
        bronze.bronze_lines(spark, f"{tmp_path}/2025-05-15"),
        "factura",
        "nombre_archivo",
    )
    assert loaded_rows == [
        ("B-1", "_Outlet 1%.csv"),
        ("B-2", "_Outlet 1%.csv"),
        ("B-3", ".a+b.csv"),
    ]
    outcomes = [
        ("loaded", 2, 1, 0),
        ("loaded", 1, 0, 0),
        ("empty", 0, 0, 0),
        ("ignored", 0, 0, 0),
    ]
    for parts in (
        split_archive_files(archive_df),
        read_folder_parts(spark, str(tmp_path)),
    ):
        assert collect_sorted_rows(file_audit(parts)) == sorted(
            file[:2] + outcome for file, outcome in zip(files, outcomes, strict=True)
        )
        assert collect_sorted_rows(header_drift(parts), "layout", "file_count") == [
            ("factura,producto", 2)
        ]


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out"):
        unpack_files(
            make_df(spark, [("../x", "")], "path string, content string"),
            str(tmp_path / "inner"),
        )
    assert not (tmp_path / "x").exists()


@pytest.mark.parametrize("width", [2, 70])
def test_file_list_read_matches_folder_read_for_any_column_count(
    spark, tmp_path, width
):
    header, record = ("|".join(f"{prefix}{n}" for n in range(width)) for prefix in "fv")
    for name, text in {
        "Río +1%.csv": f'{header}\n{record}|surplus\n"a|b"\n',
        "empty.csv": "",
    }.items():
        (tmp_path / name).write_text(text)
    file_list_rows = collect_sorted_rows(
        read_delimited(spark, [str(path) for path in tmp_path.iterdir()], "|")
    )
    assert file_list_rows == collect_sorted_rows(
        read_delimited(spark, str(tmp_path), "|")
    )
    assert [len(row) for row in file_list_rows] == [width + 2] * 2
