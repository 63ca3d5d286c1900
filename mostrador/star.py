"""Star schema for reports and models, backed by either a loaded warehouse or a raw extract."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.retail import store_from_file
from mostrador.operators.columns import drop_null_keys
from mostrador.operators.dedup import first_per_key
from mostrador.operators.joins import salted_join, adaptive_skew_join
from mostrador.plans import gold, silver
from mostrador.plans.warehouse import Warehouse
from mostrador.schemas import CATEGORY_COLUMNS, LINES_SCHEMA, PURCHASES_SCHEMA
from mostrador.sources.extracts import DataFolder, Extract
from mostrador.sources.scratch import materialize


class StarSchema(ABC):
    """Interface to typed ``purchases`` and ``lines``, the ``customers`` and ``products`` dimensions, and sales."""

    purchases: DataFrame
    lines: DataFrame
    customers: DataFrame
    products: DataFrame

    @abstractmethod
    def sales(self, *attributes: str, lines_where: Column | None = None) -> DataFrame:
        """Return sales facts with ``factura``, ``attributes``, ``fact_rows``, ``unidades`` and ``subtotal``.

        Attributes can be purchase columns, ``producto``, ``categoria`` or ``subcategoria``. Rows
        may be pre-aggregated by invoice and attributes, so sum the three measures rather than
        counting rows. ``lines_where`` filters individual line items on ``unidades`` or
        ``subtotal``.
        """

    def combinations(self, *attributes: str) -> DataFrame:
        """Return the distinct combinations of ``attributes`` (which may include ``factura``) in the fact table."""
        return (
            self.sales(*(name for name in attributes if name != "factura"))
            .select(*attributes)
            .distinct()
        )


class WarehouseStarSchema(StarSchema):
    """Star schema backed by the warehouse's silver and gold tables."""

    def __init__(self, warehouse: Warehouse):
        self.purchases = warehouse.purchases.read(list(PURCHASES_SCHEMA))
        self.lines = warehouse.lines.read(list(LINES_SCHEMA))
        self.customers = warehouse.dim_customers()
        self._products_by_id = warehouse.dim_products()
        # A legacy dimension may contain duplicate product names; line items reference the lowest id.
        self.products = first_per_key(
            drop_null_keys(self._products_by_id, ["producto"]),
            ["producto"],
            ["producto_id"],
        )
        self._fact = warehouse.fact.read()

    def sales(self, *attributes: str, lines_where: Column | None = None) -> DataFrame:
        fact = self._fact if lines_where is None else self._fact.filter(lines_where)
        if set(attributes) & {"producto", *CATEGORY_COLUMNS}:
            fact = adaptive_skew_join(fact, self._products_by_id, ["producto_id"])
        fact_rows = F.lit(1).cast("bigint").alias("fact_rows")
        return fact.select(
            "factura",
            *attributes,
            fact_rows,
            F.col("unidades").cast("bigint"),
            "subtotal"
        )


class ExtractStar(StarSchema):
    """Star schema computed on demand from an extract, equivalent to a full load without product ids.

    Extracts also identify each line item's store, so ``tienda`` is available as a sales attribute.
    """

    def __init__(self, extract: Extract):
        self.raw = extract

    @cached_property
    def typed_purchases(self) -> DataFrame:
        """Parsed purchases, including raw columns the purchases table drops, such as names and the POS total."""
        return silver.parse_purchases(self.raw.purchases)

    @cached_property
    def typed_lines(self) -> DataFrame:
        """Parsed line items with their source category and store, including those with no product."""
        return silver.parse_lines(self.raw.lines).withColumn(
            "tienda", store_from_file("nombre_archivo")
        )

    @cached_property
    def purchases(self) -> DataFrame:
        return self.typed_purchases.select(*PURCHASES_SCHEMA)

    @cached_property
    def lines(self) -> DataFrame:
        return silver.named_lines(self.typed_lines)

    @cached_property
    def customers(self) -> DataFrame:
        return silver.build_silver_customers(self.typed_purchases)

    @cached_property
    def products(self) -> DataFrame:
        return silver.product_catalog(self.typed_lines)

    def sales(self, *attributes: str, lines_where: Column | None = None) -> DataFrame:
        """Join purchases to line items, pre-aggregating one side by invoice.

        This reduces the shuffle and limits join fan-out to the distinct attribute values when an
        invoice number is duplicated on both sides.
        """
        purchase_columns = [name for name in attributes if name in PURCHASES_SCHEMA]
        line_columns = [name for name in attributes if name not in PURCHASES_SCHEMA]
        purchases = self.purchases.select("factura", *purchase_columns)
        lines = drop_null_keys(self.typed_lines, ["producto"]).drop(*CATEGORY_COLUMNS)
        if lines_where is not None:
            lines = lines.filter(lines_where)
        if set(line_columns) & set(CATEGORY_COLUMNS):
            lines = adaptive_skew_join(lines, self.products, ["producto"])

        if line_columns:
            purchases = purchases.groupBy("factura", *purchase_columns).agg(
                F.count("*").alias("fact_rows")
            )
            measures = [
                (F.col(name) * F.col("fact_rows")).alias(name)
                for name in ("unidades", "subtotal")
            ]
        else:
            lines = lines.groupBy("factura").agg(
                F.count("*").alias("fact_rows"),
                F.sum("unidades").alias("unidades"),
                F.sum("subtotal").alias("subtotal"),
            )
            measures = ["unidades", "subtotal"]
        joined_df = gold.join_purchase_lines(purchases, lines)
        return joined_df.select("factura", *attributes, "fact_rows", *measures)

    def combinations(self, *attributes: str) -> DataFrame:
        """Return distinct attribute combinations, deduplicating both join sides and salting any remaining hot keys."""
        purchase_columns = [
            name
            for name in attributes
            if name in PURCHASES_SCHEMA and name != "factura"
        ]
        line_columns = [name for name in attributes if name not in PURCHASES_SCHEMA]
        valid_lines = drop_null_keys(self.typed_lines, ["factura", "producto"])
        non_product_columns = [
            name for name in line_columns if name not in ("producto", *CATEGORY_COLUMNS)
        ]
        lines = materialize(
            valid_lines.select("factura", "producto", *non_product_columns).distinct()
        )
        if set(line_columns) & set(CATEGORY_COLUMNS):
            lines = materialize(
                salted_join(lines, self.products, ["producto"])
                .select("factura", *line_columns)
                .distinct()
            )
        purchases = self.purchases.select("factura", *purchase_columns).distinct()
        return salted_join(lines, purchases, ["factura"]).select(*attributes).distinct()


def get_current_star_schema(spark: SparkSession, data_dir: str) -> ExtractStar:
    """Return the star schema for the current extract in ``data_dir``."""
    return ExtractStar(DataFolder(spark, data_dir).current())
