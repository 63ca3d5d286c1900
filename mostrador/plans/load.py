"""Full and incremental warehouse loads.

===================  ====================  ==================================================
Table                Full load             Incremental load
===================  ====================  ==================================================
bronze_*             overwrite             overwrite
silver_clientes      overwrite             upsert on ``cliente_id``
silver_productos     overwrite, new ids    upsert on name; existing products keep their ids
silver_detalles      overwrite             upsert on ``detalle_id``
silver_compras       overwrite             overwrite the monthly partitions in the window
gold_fact_compras    overwrite             upsert purchases in the window on ``detalle_id``
===================  ====================  ==================================================

Upserts never delete rows. A run uses the same mode for all layers. Layers can also be loaded separately,
but a full silver load reassigns product ids, so the next gold load should also be a full load.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.columns import (
    drop_null_keys,
    filter_trailing_months,
    add_audit_timestamp,
)
from mostrador.operators.joins import anti_join
from mostrador.operators.keys import assign_surrogate_keys
from mostrador.operators.merge import (
    replace_by_key,
    split_key_conflicts,
    split_fast_path_rows,
    upsert_all,
    upsert_columns,
)
from mostrador.plans import bronze, gold, silver
from mostrador.plans.journal import RunJournal
from mostrador.plans.request import WINDOW_MONTHS, LoadRequest
from mostrador.plans.warehouse import Warehouse, count_table_rows
from mostrador.schemas import LINE_FIELDS, UPDATED_AT
from mostrador.session import run_in_parallel
from mostrador.sources.extracts import Extract
from mostrador.sources.landing import Feeds
from mostrador.sources.scratch import Scratch
from mostrador.sources.tables import Month, MonthlyTable, Table

log = logging.getLogger(__name__)

_LINE_KEY = ["detalle_id"]


class LoadRun:
    """A single warehouse load. Each ``store_*`` method loads one table.

    Parameters are validated on construction, before anything is written. Reusing a ``run_id`` resumes
    that run: completed tables are skipped and the rest get the same audit timestamp. With ``strict``,
    a malformed value fails its table's load instead of becoming null. ``cut_documents`` truncates
    document numbers to eight characters, for consumers that still match on that prefix. ``feeds``
    selects the files to read.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        mode: str | None = None,
        load_date: str | None = None,
        *,
        run_id: str | None = None,
        window_months: int = WINDOW_MONTHS,
        strict: bool = False,
        cut_documents: bool = False,
        feeds: Feeds = Feeds(),
    ):
        self.request = LoadRequest.parse(mode, load_date, window_months)
        self.journal = RunJournal(warehouse, self.request, run_id)
        self.warehouse = warehouse.create()
        self.strict = strict
        self.cut_documents = cut_documents
        self.feeds = feeds
        self._spark = warehouse.spark

    def run(
        self,
        source: str | Extract | None,
        stop_after: str | None = None,
        start_at: str | None = None,
    ) -> None:
        """Load every layer from a landing folder, or silver and gold from a raw extract or the bronze tables.

        Purchases and lines are independent until the fact table join, so they load in parallel.
        ``start_at`` and ``stop_after`` each name one of :attr:`Warehouse.tables`. Tables before
        ``start_at`` are used as stored, and those after ``stop_after`` are deferred until the run is resumed.
        """
        wh = self.warehouse
        from_bronze = not isinstance(source, Extract)
        names = [
            table.short_name
            for table in wh.tables
            if isinstance(source, str) or table not in wh.bronze
        ]
        for name in (start_at, stop_after):
            if name is not None and name not in names:
                raise ValueError(f"this load does not write a table {name!r}")
        tables_to_load = names[
            names.index(start_at or names[0]) : names.index(stop_after or names[-1]) + 1
        ]

        def run_step(
            table: Table | MonthlyTable, store_fn: Callable, *inputs: object
        ) -> None:
            if table.short_name in tables_to_load:
                self._once(table.short_name, partial(store_fn, *inputs))

        def load_purchases_and_customers() -> None:
            run_step(wh.bronze_purchases, self.store_bronze_purchases, source)
            raw_purchases_df = (
                wh.bronze_purchases.read() if from_bronze else source.purchases
            )
            run_in_parallel(
                self._spark,
                lambda: run_step(wh.customers, self.store_customers, raw_purchases_df),
                lambda: run_step(wh.purchases, self.store_purchases, raw_purchases_df),
            )

        def load_products_and_lines() -> None:
            run_step(wh.bronze_lines, self.store_bronze_lines, source)
            raw_lines_df = wh.bronze_lines.read() if from_bronze else source.lines
            run_step(wh.products, self.store_products, raw_lines_df)
            run_step(wh.lines, self.store_lines, raw_lines_df)

        run_in_parallel(
            self._spark, load_products_and_lines, load_purchases_and_customers
        )
        run_step(wh.fact, self.store_fact)

    def _once(self, table_name: str, store_fn: Callable[[], object]) -> None:
        if self.journal.is_done(table_name):
            log.info("run %s: %s is already stored", self.journal.run_id, table_name)
            return
        store_fn()
        self.journal.mark_done(table_name)
        log.info("run %s: stored %s", self.journal.run_id, table_name)

    def store_bronze_purchases(self, landing: str) -> None:
        with Scratch(self._spark) as scratch:
            df = bronze.bronze_purchases(
                self._spark, landing, self.journal.run_time, self.feeds, scratch
            )
            self.warehouse.bronze_purchases.overwrite_with_schema(df)

    def store_bronze_lines(self, landing: str) -> None:
        with Scratch(self._spark) as scratch:
            df = bronze.bronze_lines(
                self._spark, landing, self.journal.run_time, self.feeds, scratch
            )
            self.warehouse.bronze_lines.overwrite_with_schema(df)

    def store_purchases(self, raw_purchases_df: DataFrame) -> None:
        table = self.warehouse.purchases
        request = self.request
        df = self._stamp(silver.build_silver_purchases(raw_purchases_df, self.strict))
        if request.is_full:
            table.overwrite(df)
        else:
            recent_df = filter_trailing_months(
                df, "periodo", request.load_date, request.window_months
            )
            table.replace_months(recent_df, request.months)

    def store_customers(self, raw_purchases_df: DataFrame) -> None:
        table = self.warehouse.customers
        df = silver.build_silver_customers(
            silver.parse_purchases(raw_purchases_df, self.strict), self.cut_documents
        )
        if self.request.is_full:
            table.overwrite(self._stamp(df))
            return
        with Scratch(self._spark) as scratch:
            table.upsert(self._stamp(scratch.keep(df)), ["cliente_id"], replace_by_key)

    def store_products(self, raw_lines_df: DataFrame) -> None:
        table = self.warehouse.products
        assign_product_ids = partial(
            assign_surrogate_keys, natural_key="producto", id_column="producto_id"
        )
        with Scratch(self._spark) as scratch:
            catalog_df = scratch.keep(
                silver.product_catalog(
                    silver.get_first_line_per_product_variant(raw_lines_df, self.strict)
                )
            )
            if self.request.is_full:
                products_df = assign_product_ids(self._stamp(catalog_df))
            else:
                existing_df = table.read()
                products_df = upsert_columns(
                    existing_df,
                    self._stamp(catalog_df),
                    ["producto"],
                    update=["categoria", "subcategoria", UPDATED_AT],
                    complete=partial(assign_product_ids, existing=existing_df),
                    check_keys=False,
                )
            table.overwrite(products_df)

    def store_lines(self, raw_lines_df: DataFrame) -> None:
        """Load the silver lines table. Products must be loaded first so their ids can be looked up.

        An incremental load checks merge keys on the raw lines, before parsing values and looking up
        products, so the largest table is parsed and written only once.
        """
        table = self.warehouse.lines
        products_df = self.warehouse.products.read()
        keyed_df = silver.parse_line_ids(
            drop_null_keys(raw_lines_df.select(*LINE_FIELDS), ["producto"]), self.strict
        )

        def transform_lines(lines_df: DataFrame) -> DataFrame:
            return silver.build_silver_lines(
                silver.parse_line_values(lines_df, self.strict), products_df
            )

        if self.request.is_full:
            table.overwrite(self._stamp(transform_lines(keyed_df)))
            return
        with Scratch(self._spark) as scratch:
            fast_path_df, target_df, source_df = split_fast_path_rows(
                table.read(), keyed_df, _LINE_KEY, scratch
            )
            mergeable_df = self._quarantine_conflicts(
                transform_lines(source_df), table, scratch
            )
            merged_df = self._upsert_once(target_df, mergeable_df, _LINE_KEY)
            table.overwrite(
                self._stamp(transform_lines(fast_path_df)).unionByName(merged_df)
            )

    def store_fact(self) -> list[Month] | None:
        """Load the fact table from the silver tables. Return the affected months, or None for a full load."""
        table = self.warehouse.fact
        purchases_table = self.warehouse.purchases
        lines_table = self.warehouse.lines
        if self.request.is_full:
            table.overwrite(
                self._stamp(gold.gold_fact(purchases_table.read(), lines_table.read()))
            )
            return None
        recent_df = gold.partial_fact(
            purchases_table.read_months(self.request.months), lines_table.read()
        )
        with Scratch(self._spark) as scratch:
            return table.upsert(
                self._quarantine_conflicts(recent_df, table, scratch),
                _LINE_KEY,
                self._upsert_once,
            )

    def _stamp(self, df: DataFrame) -> DataFrame:
        return add_audit_timestamp(df, UPDATED_AT, self.journal.run_time)

    def _quarantine_conflicts(
        self, df: DataFrame, table: Table | MonthlyTable, scratch: Scratch
    ) -> DataFrame:
        """Quarantine conflicting rows that share a line id, and return the rest deduplicated and timestamped."""
        mergeable_df, conflicts_df = split_key_conflicts(df, _LINE_KEY, scratch)
        quarantined_df = self._stamp(conflicts_df).withColumn(
            "run_id", F.lit(self.journal.run_id)
        )
        self.warehouse.quarantine(table).write_partitions(quarantined_df)
        return self._stamp(mergeable_df)

    def _upsert_once(
        self, target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert idempotently, in case the run is interrupted between the write and the journal update.

        The run's audit timestamp identifies rows written by an earlier attempt. Two kinds of rows would
        otherwise be duplicated: that attempt's lines with a null id, which never match, and stale copies
        of rows it moved to another month without removing them from the original partition.
        """
        if self.journal.is_resumed:
            is_from_this_run = F.col(UPDATED_AT).eqNullSafe(
                F.lit(self.journal.run_time)
            )
            written_df = drop_null_keys(target_df.filter(is_from_this_run), keys)
            target_df = anti_join(
                target_df.filter(~is_from_this_run), written_df, keys
            ).unionByName(written_df)
        return upsert_all(target_df, source_df, keys, check_keys=False)


def run_load(
    warehouse: Warehouse,
    landing: str | None,
    mode: str | None = None,
    load_date: str | None = None,
    through: str = "gold",
    start: str = "bronze",
    **options,
) -> dict[str, int]:
    """Load layers ``start`` to ``through`` inclusive, then log and return the bronze and silver row counts.

    Bronze reads the ``landing`` folder, and every other layer reads its upstream layer. ``mode`` is
    ``Historico`` or ``Incremental`` (case-insensitive). ``options`` are passed to :class:`LoadRun`.
    """
    first_table = warehouse.layer(start)[0]
    last_table = warehouse.layer(through)[-1]
    if warehouse.tables.index(first_table) > warehouse.tables.index(last_table):
        raise ValueError(f"{start} comes after {through}")
    if first_table in warehouse.bronze and landing is None:
        raise ValueError("loading bronze needs a landing folder")
    LoadRun(warehouse, mode, load_date, **options).run(
        landing, last_table.short_name, first_table.short_name
    )
    row_counts = dict(
        count_table_rows([*warehouse.bronze, *warehouse.silver]).collect()
    )
    log.info("row counts: %s", row_counts)
    return row_counts


def run_layer(
    warehouse: Warehouse,
    layer: str,
    mode: str | None = None,
    load_date: str | None = None,
    **options,
) -> dict[str, int]:
    """Load only ``silver`` or ``gold`` from its upstream layer, leaving the other layers unchanged."""
    return run_load(
        warehouse, None, mode, load_date, through=layer, start=layer, **options
    )
