"""Generate a small dataset in which nearly every row is an edge case.

All names, document numbers and corrupted values are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from mostrador.schemas import (
    LINE_FIELDS,
    LINE_TEXT_SCHEMA,
    PURCHASE_FIELDS,
    PURCHASE_TEXT_SCHEMA,
)
from tests.helpers import make_raw_line, make_raw_purchase

_TIMESTAMP_TYPE = pa.timestamp("us")
_PURCHASES_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in PURCHASE_TEXT_SCHEMA),
        ("fecha_carga", _TIMESTAMP_TYPE),
    ]
)
_LINES_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in LINE_TEXT_SCHEMA),
        ("fecha_carga", _TIMESTAMP_TYPE),
    ]
)
_STRING_TYPE = pa.string()
SCHEMAS = {
    "compras_raw": _PURCHASES_SCHEMA,
    "compras_prev": _PURCHASES_SCHEMA,
    "compras_feed": _PURCHASES_SCHEMA,
    "detalles_raw": _LINES_SCHEMA,
    "detalles_prev": _LINES_SCHEMA,
    "productos_dim": pa.schema(
        {
            "producto_id": pa.int64(),
            "producto": _STRING_TYPE,
            "categoria": _STRING_TYPE,
            "subcategoria": _STRING_TYPE,
            "fecha_actualizacion": _TIMESTAMP_TYPE,
        }
    ),
    "landing_files": pa.schema(
        {
            "path": _STRING_TYPE,
            "delivery": pa.int32(),
            "arrived_at": _TIMESTAMP_TYPE,
            "content": _STRING_TYPE,
        }
    ),
    "load_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "tipo_carga": _STRING_TYPE,
            "fecha_carga": _STRING_TYPE,
        }
    ),
}

_EDGE_CASE_INTEGERS = [
    None,
    "",
    " ",
    "x",
    "5.0",
    "5\t",
    "+5",
    "-3",
    "007",
    "3000000000",
    "9" * 20,
    "５",
    "5\n",
]
_EDGE_CASE_PRICES = [
    None,
    "",
    "12,50",
    "$ 3",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    ".5",
    "5.",
    "1e2",
    "-2.5",
    "0",
    "0x10",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2025-6-1",
    "2025-02-30",
    "0000-01-01",
    "2025-06-01T00",
    "2025-10-05",
    "2019-12-31",
]
_PRODUCTS = [
    *(
        f"Lámpara {variant} {i}"
        for variant in ("azul", "roja", "mini")
        for i in range(40)
    ),
    *(
        "",
        " ",
        "Lampara azul 1",
        "LÁMPARA  azul\u00a01",
        "La\u0301mpara azul 1",
        "Lámpra azul 1",
        "Lmpra azul 1",
    ),
    *("a", "b", "ab", "ba", "Taza 😀", "Taza ﬁna", "Taza fina", "Taza ｚ"),
    *("largo " * 60, "largo " * 30 + "lago " + "largo " * 29),
]


def _maybe_inject_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_purchase(rng: random.Random, purchase_id: int) -> dict:
    order_date = date(2025, 6, 30) - timedelta(
        days=rng.choice([rng.randrange(120), rng.randrange(800)])
    )
    ship_date, delivery_date = (
        order_date + timedelta(days=rng.randrange(-2, 12)) for _ in range(2)
    )
    customer_id = rng.choice([1, rng.randrange(2, 90), rng.randrange(2, 90)])
    document = rng.choice(
        [
            f"{customer_id + 7000}",
            f"0000{customer_id + 7000}",
            f"20{customer_id:09d}",
            f"10{customer_id // 3:09d}",
        ]
    )
    edge_case_codes = [
        None,
        "",
        "77",
        "8-",
        "8-0",
        "C9-1",
        "5-2-3",
        " 6 - 7001 ",
        "-4-4",
        f"{customer_id}-{customer_id + 7001}",
    ]
    return make_raw_purchase(
        venta_id=_maybe_inject_edge_case(
            rng, str(purchase_id), [*_EDGE_CASE_INTEGERS, "12", " 12 "]
        ),
        factura=_maybe_inject_edge_case(
            rng, f"B-{purchase_id}", [None, "", " ", f" b-{purchase_id} ", "B-7", "B-8"]
        ),
        fecha_orden=_maybe_inject_edge_case(
            rng,
            order_date.isoformat(),
            [*_EDGE_CASE_DATES, f" {order_date} ", "2025-06-15"],
        ),
        fecha_entrega=_maybe_inject_edge_case(
            rng,
            f"{delivery_date:%d/%m/%Y}",
            [None, "1/2/2025", "31/04/2025", "pendiente"],
        ),
        fecha_envio=_maybe_inject_edge_case(
            rng,
            f"{ship_date:%d-%m-%y}",
            [None, "NaN", ' "NaN" ', "nan", "", "01-01-99"],
            0.3,
        ),
        estado=_maybe_inject_edge_case(
            rng, rng.choice("1234555555"), [*_EDGE_CASE_INTEGERS, "9"]
        ),
        cliente_code=_maybe_inject_edge_case(
            rng,
            "1-0" if customer_id == 1 else f"{customer_id}-{document}",
            edge_case_codes,
        ),
        tipo_cliente=rng.choice(
            ["Minorista", " minorista", "Pequeña empresa", "", None]
        ),
        nombres=rng.choice(
            [None, "", "ana  maría ", " ÚRSULA", "jean-luc", "o'neil\tx"]
        ),
        apellidos=rng.choice(
            [None, "ÑANDÚ de la vega", " rojas", f"Apellido{customer_id}"]
        ),
        vendedor=rng.choice(
            [None, " ", "No Identificado", "Eva", " Eva ", "eva", "Luis", "Rita"]
        ),
        departamento=rng.choice([None, "", "Norte", " Norte ", "norte", "Sur\t"]),
        metodo_pago=rng.choice([None, "Efectivo", "Vale "]),
        subtotal=_maybe_inject_edge_case(
            rng, rng.choice(["10.00", "20", "2.505"]), _EDGE_CASE_PRICES
        ),
        tipo_compra=rng.choice(["Presencial", "Online"]),
    )


def _generate_line(rng: random.Random, line_id: int, num_invoices: int) -> dict:
    """Generate a line with skewed keys: a third of lines share two invoices and a fifth share one product."""
    invoice = (
        rng.choice(["B-7", "B-8"])
        if rng.random() < 0.33
        else f"B-{rng.randrange(num_invoices + 9)}"
    )
    return make_raw_line(
        detalle_id=_maybe_inject_edge_case(
            rng, str(line_id), [*_EDGE_CASE_INTEGERS, "40", str(line_id - 1)]
        ),
        factura=_maybe_inject_edge_case(
            rng, invoice, [None, "", "S/N", invoice.lower()], 0.05
        ),
        categoria=rng.choice(["Hogar", " hogar", "Ñandú", "", None]),
        subcategoria=rng.choice(["Luces", "Baño", "Cocina", "Sala", " ", None]),
        producto=_maybe_inject_edge_case(
            rng,
            rng.choice(_PRODUCTS),
            [None, "Bolsa", "Bolsa", " Bolsa ", "Bolsa"],
            0.25,
        ),
        unidades=_maybe_inject_edge_case(
            rng, rng.choice("11123"), [*_EDGE_CASE_INTEGERS, "0"]
        ),
        precio_unitario=_maybe_inject_edge_case(
            rng,
            rng.choice(["10.00", "10", "10.00", "2.505", "0.335", "55"]),
            _EDGE_CASE_PRICES,
        ),
        oferta_id=_maybe_inject_edge_case(
            rng, None, ["1", "2", " 2", "NaN", "7.0"], 0.3
        ),
        nombre_archivo=rng.choice(["Plaza Sur.csv", "Plaza Sur.v2.csv", "a+b", ".csv"]),
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 15)


def _generate_previous_snapshot(
    rng: random.Random, rows: list[dict], deleted_rows: list[dict], columns: list[str]
) -> list[dict]:
    """Generate an earlier snapshot of `rows`, before some were inserted, deleted or updated."""
    retained_rows = [row for row in rows if rng.random() > 0.1]
    nulled_rows = [
        row | {rng.choice(columns): None} if rng.random() < 0.05 else row
        for row in retained_rows
    ]
    modified_rows = [
        row | {columns[0]: rng.choice(rows)[columns[0]]} if rng.random() < 0.15 else row
        for row in nulled_rows
    ]
    return _add_duplicates(rng, modified_rows + deleted_rows)


def _feed(rng: random.Random, purchases: list[dict]) -> list[dict]:
    """Generate feed messages at whole-day offsets so that many arrive exactly on a deadline."""
    messages = []
    for purchase in purchases:
        start_time = datetime(2025, 5, 1) + timedelta(days=rng.randrange(50))
        for _ in range(rng.randrange(1, 4)):
            arrival_time = start_time + timedelta(
                days=rng.choice([0, 0, 1, 7, 7, 8, 20])
            )
            messages.append(
                purchase
                | {
                    "estado": rng.choice([*"123459x", None]),
                    "fecha_carga": arrival_time,
                }
            )
    redeliveries = [
        row | {"fecha_carga": row["fecha_carga"] + timedelta(days=15)}
        for row in messages[::9]
    ]
    return _add_duplicates(rng, messages + redeliveries)


def _to_camel_case(name: str, lower_first: bool) -> str:
    pascal_case = name.title().replace("_", "")
    return (
        pascal_case[0].lower() + pascal_case[1:]
        if lower_first
        else pascal_case.replace("Id", "ID")
    )


def _to_csv(
    rng: random.Random,
    rows: list[dict],
    fields: tuple,
    separator: str,
    extra_field: str,
) -> str:
    columns = (
        rng.sample(fields, len(fields) - rng.randrange(2))
        if rng.random() < 0.6
        else list(fields)
    )
    columns += [extra_field] * rng.randrange(2)
    lower_first = rng.random() < 0.5
    lines = [separator.join(_to_camel_case(name, lower_first) for name in columns)]
    for row in rows:
        values = [
            (row.get(name, "C:\\") or "").replace('"', "").replace("\n", "")
            for name in columns
        ]
        values = [
            f'"{value}{separator}"' if rng.random() < 0.01 else value
            for value in values
        ]
        values = _maybe_inject_edge_case(
            rng, values, [values[:3], [*values, "surplus"], ['""', *values[1:]]], 0.06
        )
        lines += [separator.join(values)] + [""] * (rng.random() < 0.03)
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _to_json(rng: random.Random, rows: list[dict], extra_field: str) -> str:
    lower_first, objects = rng.random() < 0.5, []
    for row in rows:
        values = {
            _to_camel_case(name, lower_first): json.dumps(row[name])
            for name in PURCHASE_FIELDS
            if rng.random() < 0.97
        }
        values[_to_camel_case("subtotal", lower_first)] = rng.choice(
            ["1.50", "NaN", "-2E+3", "7", "true", '"a\\": 1.50}"']
        )
        values |= (
            {_to_camel_case(extra_field, lower_first): '"W1"'}
            if rng.random() < 0.2
            else {}
        )
        objects.append(
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in values.items())
            + "}"
        )
    return "[\n" + ",\n".join(objects) + "\n]\n"


def _generate_delivery(
    rng: random.Random, delivery_number: int, purchases: list[dict], lines: list[dict]
) -> list[dict]:
    extra_field = f"extra_{'ab'[delivery_number - 1]}"
    store_files = [
        "Plaza Sur.1.csv",
        "a+b 100%.2.csv",
        "x[1]{2}.csv",
        "Norte.v2.csv",
        "n.csv",
    ]
    files = {
        **{
            f"compras/Presencial.{n}.csv": _to_csv(
                rng, purchases[n::6], PURCHASE_FIELDS, ";", extra_field
            )
            for n in range(3)
        },
        **{
            f"compras/Online.{n}.json": _to_json(rng, purchases[n::6], extra_field)
            for n in range(3, 6)
        },
        **{
            f"detalles/{name}": _to_csv(rng, lines[n::5], LINE_FIELDS, "|", extra_field)
            for n, name in enumerate(store_files)
        },
        "compras/Online.cut.json": _to_json(rng, purchases[:9], "only_in_cut_file")[
            :-40
        ],
        "compras/Online.none.json": "[]",
        "compras/Online.void.json": "",
        "compras/Online.object.json": '{"VentaID": 1}',
        "compras/Online.scalars.json": '[{"VentaID": 1}, null]',
        "compras/Otro.csv": "VentaID\n1\n",
        "detalles/header.csv": "DetalleID|Solo.Cabecera",
        "detalles/void.csv": "",
        "detalles/stray.csv.tmp": "DetalleID|Factura\n1|B-1\n",
        "detalles/old/nested.csv": "DetalleID|Factura\n1|B-1\n",
    }
    arrival_date = ["2025-05-15", "2025-06-30"][delivery_number - 1]
    return [
        {
            "path": f"{arrival_date}/{path}",
            "delivery": delivery_number,
            "arrived_at": datetime.fromisoformat(arrival_date),
            "content": content,
        }
        for path, content in files.items()
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    purchases = _add_duplicates(rng, [_generate_purchase(rng, i) for i in range(360)])
    lines = _add_duplicates(rng, [_generate_line(rng, i, 360) for i in range(1500)])
    deleted_purchases = [_generate_purchase(rng, 360 + i) for i in range(8)]
    deleted_purchases.append(
        _generate_purchase(rng, 368) | {"fecha_orden": "2025-11-02"}
    )
    deleted_lines = [
        _generate_line(rng, 1500 + i, 360) | {"producto": "Retirado"} for i in range(30)
    ]
    previous_purchases = _generate_previous_snapshot(
        rng, purchases, deleted_purchases, ["fecha_orden", "estado", "apellidos"]
    )
    previous_lines = _generate_previous_snapshot(
        rng, lines, deleted_lines, ["unidades", "categoria", "factura"]
    )
    product_names = [None, None, "Bolsa", "Bolsa", "Retirado", *_PRODUCTS[::3]]
    requests = [
        (mode, load_date)
        for mode in (None, "", " HISTORICO\t", "Histórico", "incremental")
        for load_date in (
            None,
            "",
            "2025-1-5",
            "2025-02-29",
            "25-06-30",
            "2031-01-01",
            "2025-06-30 10:00",
        )
    ]
    return {
        "compras_raw": purchases,
        "detalles_raw": lines,
        "compras_prev": previous_purchases,
        "detalles_prev": previous_lines,
        "compras_feed": _feed(rng, purchases),
        "productos_dim": [
            {
                "producto_id": 2**33 - 7 * n,
                "producto": name,
                "categoria": "VIEJA",
                "fecha_actualizacion": datetime(2024, 1, 1),
            }
            for n, name in enumerate(product_names)
        ],
        "landing_files": _generate_delivery(rng, 1, previous_purchases, previous_lines)
        + _generate_delivery(rng, 2, purchases, lines),
        "load_requests": [
            {"request_id": n, "tipo_carga": mode, "fecha_carga": load_date}
            for n, (mode, load_date) in enumerate(requests)
        ],
    }


def write_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table to `folder`. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
