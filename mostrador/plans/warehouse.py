"""Table and view definitions for a warehouse."""

import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador import schemas
from mostrador.operators.columns import Schema, union_by_name
from mostrador.schemas import with_updated_at_field
from mostrador.sources.folders import SharedPath, resolve_path
from mostrador.sources.scratch import new_scratch_path
from mostrador.sources.tables import (
    MonthlyTable,
    PartitionedTable,
    Table,
    get_catalog_metadata,
    to_sql_literal,
)

LAYERS = ("bronze", "silver", "gold")

CUSTOMER_VIEW = "gold_dim_clientes"
PRODUCT_VIEW = "gold_dim_productos"


class Warehouse:
    """A ``database``, optionally qualified as ``catalog.database``, with tables stored under ``root``.

    ``locations`` overrides the path of a table or a whole layer, by name. Paths may be relative to
    ``root``. Under a layer's path, table directories omit the layer prefix: ``silver/clientes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        root: str,
        locations: Mapping[str, str] | None = None,
    ):
        if not re.fullmatch(r"(\w+\.)?\w+", database, re.ASCII):
            raise ValueError(
                f"{database!r} is not a plain database name, with or without a catalog"
            )
        self.spark = spark
        self.database = database
        self.root = SharedPath(spark, root).uri()
        self._locations = {
            name: SharedPath(spark, resolve_path(self.root, path)).uri()
            for name, path in (locations or {}).items()
        }

        self.bronze_purchases = self.table(
            "bronze_compras", schemas.BRONZE_PURCHASES_SCHEMA
        )
        self.bronze_lines = self.table("bronze_detalles", schemas.BRONZE_LINES_SCHEMA)
        self.purchases = self.monthly_table(
            "silver_compras", with_updated_at_field(schemas.PURCHASES_SCHEMA)
        )
        self.customers = self.table(
            "silver_clientes", with_updated_at_field(schemas.CUSTOMERS_SCHEMA)
        )
        self.products = self.table(
            "silver_productos", with_updated_at_field(schemas.PRODUCTS_SCHEMA)
        )
        self.lines = self.table(
            "silver_detalles", with_updated_at_field(schemas.LINES_SCHEMA)
        )
        self.fact = self.monthly_table(
            "gold_fact_compras",
            with_updated_at_field(schemas.FACT_SCHEMA),
            lookup_key="detalle_id",
        )

        self.bronze = (self.bronze_purchases, self.bronze_lines)
        self.silver = (self.purchases, self.customers, self.products, self.lines)
        # Dependency order: each table follows its upstream tables.
        self.tables = (*self.bronze, *self.silver, self.fact)

        if unknown := self._locations.keys() - {
            *LAYERS,
            *(table.short_name for table in self.tables),
        }:
            raise ValueError(f"{sorted(unknown)} are neither layers nor tables")
        for table, other_table in permutations(self.tables, 2):
            if f"{table.location}/".startswith(f"{other_table.location}/"):
                raise ValueError(
                    f"{table.short_name} would lie in the folder of {other_table.short_name}"
                )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse whose files exist for the lifetime of the Spark application."""
        return cls(
            spark, f"mostrador_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        ).create()

    def place(self, name: str, schema: Schema) -> tuple[SparkSession, str, Schema, str]:
        """Return a table's constructor arguments: session, qualified name, schema and location."""
        layer, _, base_name = name.partition("_")
        default_path = (
            f"{self._locations[layer]}/{base_name}"
            if layer in self._locations
            else f"{self.root}/{name}"
        )
        return (
            self.spark,
            f"{self.database}.{name}",
            schema,
            self._locations.get(name, default_path),
        )

    def layer(self, name: str) -> list[Table | MonthlyTable]:
        """Return the tables in the ``bronze``, ``silver`` or ``gold`` layer."""
        if name not in LAYERS:
            raise ValueError(f"unknown layer {name!r}; use one of {LAYERS}")
        return [table for table in self.tables if table.short_name.startswith(name)]

    def table(self, name: str, schema: Schema) -> Table:
        return Table(*self.place(name, schema))

    def monthly_table(
        self, name: str, schema: Schema, lookup_key: str | None = None
    ) -> MonthlyTable:
        return MonthlyTable(*self.place(name, schema), lookup_key=lookup_key)

    def partitioned_table(
        self, name: str, schema: Schema, *partition_columns: str
    ) -> PartitionedTable:
        return PartitionedTable(*self.place(name, schema), partition_columns)

    def quarantine(self, table: Table | MonthlyTable) -> PartitionedTable:
        """Get or create the quarantine table, partitioned by run, for rows that could not be merged into ``table``."""
        schema = {**table.schema, "run_id": "string"}
        return self.partitioned_table(
            f"quarantine_{table.short_name}", schema, "run_id"
        ).create()

    def create(self) -> "Warehouse":
        """Create the database, tables and views if missing. Existing data is kept, even if not in the catalog."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(self.root)}"
        )
        for table in self.tables:
            table.create()
        for view, table, columns in (
            (CUSTOMER_VIEW, self.customers, schemas.CUSTOMERS_SCHEMA),
            (PRODUCT_VIEW, self.products, schemas.PRODUCTS_SCHEMA),
        ):
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.database}.{view}"
                f" AS SELECT {', '.join(columns)} FROM {table.name}"
            )
        return self

    def dim_customers(self) -> DataFrame:
        return self.spark.table(f"{self.database}.{CUSTOMER_VIEW}")

    def dim_products(self) -> DataFrame:
        return self.spark.table(f"{self.database}.{PRODUCT_VIEW}")

    def layout(self) -> DataFrame:
        """Return each table's catalog ``location`` (relative to the root when under it) and row count."""

        def describe_table(table: Table | MonthlyTable) -> DataFrame:
            location = F.lit(table.registered_location().removeprefix(f"{self.root}/"))
            return count_table_rows([table]).select(
                "table_name", location.alias("location"), "row_count"
            )

        return union_by_name(*map(describe_table, self.tables))

    def inventory(self) -> DataFrame:
        """Return one row per catalog table or view, with its column count, partition columns and row count."""

        def describe_object(name: str) -> DataFrame:
            metadata = get_catalog_metadata(self.spark, f"{self.database}.{name}")
            partition_columns = ",".join(metadata.get("partition_columns", []))
            return self.spark.table(f"{self.database}.{name}").agg(
                F.lit(name).alias("object_name"),
                F.lit("view" if metadata["type"] == "VIEW" else "table").alias(
                    "object_kind"
                ),
                F.lit(len(metadata["columns"])).alias("column_count"),
                F.lit(partition_columns or None)
                .cast("string")
                .alias("partition_column"),
                F.count("*").alias("row_count"),
            )

        catalog_objects = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return union_by_name(
            *(
                describe_object(row.tableName)
                for row in catalog_objects
                if not row.isTemporary
            )
        )


def count_table_rows(tables: Sequence[Table | PartitionedTable]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each stored table."""
    return union_by_name(
        *(
            table.read().agg(
                F.lit(table.short_name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for table in tables
        )
    )
