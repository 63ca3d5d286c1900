"""Readers for a data folder holding Parquet copies of raw extracts, the message feed and landing files."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mostrador.schemas import BRONZE_LINES_SCHEMA, BRONZE_PURCHASES_SCHEMA
from mostrador.sources.tables import to_ddl

# Snapshot date of the current extract.
EXTRACT_DATE = date(2025, 6, 30)

# Extracts store wall-clock timestamps without a time zone.
RAW_PURCHASES_SCHEMA = BRONZE_PURCHASES_SCHEMA | {"fecha_carga": "timestamp_ntz"}
RAW_LINES_SCHEMA = BRONZE_LINES_SCHEMA | {"fecha_carga": "timestamp_ntz"}


@dataclass(frozen=True)
class Extract:
    """A full snapshot of raw purchases and invoice lines as of a given date."""

    purchases: DataFrame
    lines: DataFrame


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables under ``path``, each stored as ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def _read(self, table: str, schema: dict[str, str] | None = None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema)) if schema else self.spark.read
        return reader.parquet(f"{self.path}/{table}.parquet")

    def current(self) -> Extract:
        return Extract(
            self._read("compras_raw", RAW_PURCHASES_SCHEMA),
            self._read("detalles_raw", RAW_LINES_SCHEMA),
        )

    def previous(self) -> Extract:
        return Extract(
            self._read("compras_prev", RAW_PURCHASES_SCHEMA),
            self._read("detalles_prev", RAW_LINES_SCHEMA),
        )

    def feed(self) -> DataFrame:
        """Read the purchase feed, with one message per status reached. ``fecha_carga`` is the arrival time."""
        return self._read("compras_feed", RAW_PURCHASES_SCHEMA)

    def product_dimension(self) -> DataFrame:
        """Read the product dimension, including ids, as written by earlier loads."""
        return self._read("productos_dim")

    def landing_archive(self) -> DataFrame:
        """Return one row per landing file: ``path``, ``delivery``, ``arrived_at`` and ``content``."""
        return self._read("landing_files")

    def load_requests(self) -> DataFrame:
        return self._read("load_requests")
