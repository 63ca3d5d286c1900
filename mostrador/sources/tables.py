"""Parquet tables in the session catalog and their write strategies.

Existing data is never deleted until its replacement is fully written, so a failed job leaves the
table unchanged, and a table can be overwritten by a query that reads from it:

* Partitioned tables use dynamic partition overwrite, which stages the new partitions and swaps
  them in when the job commits.
* Unpartitioned tables alternate between two folders. New data is written to the standby folder,
  which then becomes the table location. This writes the data once (staging and copying back would
  write it twice) and preserves the previous version for in-flight readers. Each completed folder
  gets a commit marker with a generation number, which a new catalog uses to find the latest version.

Assumes a single writer per table.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mostrador.functions import quoted
from mostrador.functions.months import in_months
from mostrador.operators.columns import Schema
from mostrador.operators.lookup import prefilter_by_keys
from mostrador.operators.merge import upsert_all
from mostrador.session import run_in_parallel
from mostrador.sources.folders import SharedPath

Month = date | None
MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_STORAGE_SLOTS = ("a", "b")
_GENERATION = "_generation"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNLISTED_PARTITION_MESSAGE = "rows fall outside the months to replace"


class SchemaMismatchError(ValueError):
    """The input's column names or types don't match the table schema."""


class UnlistedPartitionError(ValueError):
    """The input contains rows outside the months being replaced."""


class MissingCommitMarkerError(RuntimeError):
    """A table's folders contain data files, but neither has a commit marker."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_catalog_metadata(spark: SparkSession, name: str) -> dict:
    """Return the catalog metadata for a table or view."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


@dataclass(frozen=True)
class _StoredTable:
    spark: SparkSession
    name: str
    schema: Schema
    location: str

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    def registered_location(self) -> str:
        """Return the table location registered in the catalog."""
        return get_catalog_metadata(self.spark, self.name)["location"]

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return df.select(*columns) if columns else df

    def _conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema and reorder columns to match the table, since inserts are positional."""
        expected, actual = self.read().dtypes, df.dtypes
        if sorted(expected) != sorted(actual):
            raise SchemaMismatchError(
                f"{self.name} expects {sorted(set(expected) - set(actual))}"
                f" and does not take {sorted(set(actual) - set(expected))}"
            )
        return df.select([quoted(name) for name, _ in expected])


@dataclass(frozen=True)
class Table(_StoredTable):
    """An unpartitioned table."""

    def create(self) -> "Table":
        """Register the table if it doesn't exist, recovering the latest committed version on disk."""
        if self.spark.catalog.tableExists(self.name):
            return self
        folders = [f"{self.location}/{slot}" for slot in _STORAGE_SLOTS]
        generation, latest_folder = max(
            (self._generation(folder), folder) for folder in folders
        )
        if generation < 0:
            if SharedPath(self.spark, f"{self.location}/?/*.parquet").matching_files():
                raise MissingCommitMarkerError(
                    f"write 1 to a file {_GENERATION} in the complete one of {folders}"
                )
            generation, latest_folder = 0, folders[0]
            self._mark(latest_folder, generation)
        self._register(latest_folder, None if generation else self.schema)
        return self

    def _generation(self, folder: str) -> int:
        """Read the generation (overwrite count) from the commit marker in ``folder``; -1 if uncommitted."""
        marker = SharedPath(self.spark, f"{folder}/{_GENERATION}")
        return int(marker.exists() and marker.read_text() or -1)

    def _mark(self, folder: str, generation: int) -> None:
        SharedPath(self.spark, f"{folder}/{_GENERATION}").write_text(str(generation))

    def _register(self, folder: str, schema: Schema | None = None) -> None:
        """Register the table at ``folder``, inferring the schema from its files if ``schema`` is omitted."""
        columns_ddl = f"({to_ddl(schema)})" if schema else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {columns_ddl} USING parquet LOCATION {to_sql_literal(folder)}"
        )

    def _folders(self) -> tuple[str, str]:
        """Return the ``(active, standby)`` folders."""
        first, second = (f"{self.location}/{slot}" for slot in _STORAGE_SLOTS)
        is_first_active = get_catalog_metadata(self.spark, self.name)[
            "location"
        ].endswith(f"/{_STORAGE_SLOTS[0]}")
        return (first, second) if is_first_active else (second, first)

    def _write_spare(self, df: DataFrame) -> str:
        active, standby = self._folders()
        df.write.mode("overwrite").parquet(standby)
        self._mark(standby, max(self._generation(active), 0) + 1)
        return standby

    def overwrite(self, df: DataFrame) -> None:
        """Atomically replace all rows, preserving the table's schema and dependent views."""
        new_location = self._write_spare(self._conform(df))
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(new_location)}"
        )

    def overwrite_with_schema(self, df: DataFrame) -> None:
        """Replace both data and schema. The table is external, so dropping it doesn't delete its files."""
        new_location = self._write_spare(df)
        self.spark.sql(f"DROP TABLE {self.name}")
        self._register(new_location, dict(df.dtypes))

    def forget_previous(self) -> None:
        """Purge the previous version by overwriting the standby folder with an empty DataFrame."""
        self.read().limit(0).write.mode("overwrite").parquet(self._folders()[1])

    def registered_location(self) -> str:
        """Return the table's base location from the catalog, regardless of which folder is active."""
        return super().registered_location().rpartition("/")[0]

    def append(self, df: DataFrame) -> None:
        self._conform(df).write.insertInto(self.name)

    def upsert(
        self, source: DataFrame, keys: Sequence[str], merge: MergeFunction = upsert_all
    ) -> None:
        self.overwrite(merge(self.read(), self._conform(source), keys))


@dataclass(frozen=True)
class PartitionedTable(_StoredTable):
    """A table written with dynamic partition overwrite, with files sorted by ``lookup_key`` if set."""

    partition_columns: tuple[str, ...]
    lookup_key: str | None = None

    def create(self):
        """Register the table if it doesn't exist, recovering any partitions on disk."""
        if self.spark.catalog.tableExists(self.name):
            return self
        folder = SharedPath(self.spark, self.location)
        folder_existed = folder.exists()
        folder.make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.schema)}) USING parquet"
            " OPTIONS (partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY ({', '.join(self.partition_columns)})"
            f" LOCATION {to_sql_literal(self.location)}"
        )
        if folder_existed:
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def write_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. The write is idempotent."""
        self._insert(self._arrange(df))

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files while still splitting large partitions."""
        return self._conform(df).hint("rebalance", *self.partition_columns)

    def _insert(self, df: DataFrame) -> None:
        properties = get_catalog_metadata(self.spark, self.name).get(
            "storage_properties", {}
        )
        options = {key.lower(): value for key, value in properties.items()}
        if options.get("partitionoverwritemode") != "dynamic":
            raise RuntimeError(
                f"{self.name} lacks partitionOverwriteMode; a write would wipe it"
            )
        if self.lookup_key:
            df = df.sortWithinPartitions(*self.partition_columns, self.lookup_key)
        df.write.insertInto(self.name, overwrite=True)

    def partitions(self) -> list[tuple[str | None, ...]]:
        """List each partition's values from the catalog as strings, with None for nulls."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (
            [unquote(segment.partition("=")[2]) for segment in row[0].split("/")]
            for row in partition_rows
        )
        return [
            tuple(None if value == _NULL_PARTITION else value for value in row)
            for row in values
        ]

    def _partition(self, values: Sequence[object]) -> str:
        literals = (
            "NULL" if value is None else to_sql_literal(str(value)) for value in values
        )
        return f"PARTITION ({', '.join(map('{} = {}'.format, self.partition_columns, literals))})"

    def _empty(self, values: Sequence[object]) -> None:
        """Truncate a partition. Required before dropping it, since a drop doesn't delete its files."""
        empty_query = f"SELECT {', '.join(['NULL'] * (len(self.read().columns) - len(values)))} LIMIT 0"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._partition(values)} {empty_query}"
        )

    def _drop(self, partitions: Sequence[Sequence[object]]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._partition, partitions))}"
        )


@dataclass(frozen=True)
class MonthlyTable(PartitionedTable):
    """A table partitioned by month (``periodo``). Undated rows go to the null partition, None."""

    partition_columns: tuple[str, ...] = ("periodo",)

    def months(self) -> list[Month]:
        """List the months that have a partition in the catalog."""
        return [month and date.fromisoformat(month) for (month,) in self.partitions()]

    def read_months(self, months: Iterable[Month]) -> DataFrame:
        return self.read().filter(in_months("periodo", months))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all partitions, preserving the table schema."""
        self._replace(df, self.months())

    def replace_months(self, df: DataFrame, months: Sequence[Month]) -> None:
        """Overwrite exactly the partitions in ``months``, dropping any that have no rows in ``df``.

        If ``df`` contains any other month, the job fails before it commits.
        """
        month = F.when(in_months("periodo", months), F.col("periodo"))
        validated_df = df.withColumn(
            "periodo", month.otherwise(F.raise_error(_UNLISTED_PARTITION_MESSAGE))
        )
        self._conform(df)
        try:
            self._replace(validated_df, months)
        except PySparkException as error:
            if (
                error.getCondition() == "USER_RAISED_EXCEPTION"
                and _UNLISTED_PARTITION_MESSAGE in str(error)
            ):
                raise UnlistedPartitionError(
                    f"{self.name}: {_UNLISTED_PARTITION_MESSAGE}"
                ) from error
            raise

    def upsert(
        self, source: DataFrame, keys: Sequence[str], merge: MergeFunction = upsert_all
    ) -> list[Month]:
        """Upsert by key across all partitions and return the months that were rewritten.

        An update can move a row to another month, so both the source's months and those of the matched
        target rows are rewritten. The lookup scans only the key columns of row groups that may contain
        source keys and shuffles only candidate matches, so its cost doesn't grow with table history.
        ``source`` should be materialized.
        """
        source = self._conform(source)
        candidates_df = prefilter_by_keys(
            self.read([*keys, "periodo"]), source, keys[0]
        )
        matched_months_df = (
            candidates_df.distinct()
            .join(source, list(keys), "left_semi")
            .select("periodo")
        )
        months = collect_distinct_months(
            source.select("periodo").union(matched_months_df)
        )
        if months:
            self._replace(merge(self.read_months(months), source, keys), months)
        return months

    def sync(self, df: DataFrame) -> list[Month]:
        """Sync the table to ``df`` by rewriting only the changed months, and return those months.

        Months are compared by row count and sum of row hashes, so only one aggregate row per month
        is shuffled. Timestamps are treated as audit columns and excluded from the comparison.
        ``df`` must be deterministic, because it is evaluated again for the changed months.
        """
        source_df = self._conform(df)
        hash_columns = [
            name for name, dtype in source_df.dtypes if dtype != "timestamp"
        ]
        row_hash = F.xxhash64(*hash_columns, *map(F.isnull, hash_columns))
        # Sum the high and low 32 bits separately as integers; full hashes would need slow, wide decimals.
        hash_sums = [
            F.sum(F.shiftright(bits, 32))
            for bits in (F.col("_hash"), F.shiftleft("_hash", 32))
        ]

        def collect_checksums(input_df: DataFrame) -> set:
            return set(
                input_df.withColumn("_hash", row_hash)
                .groupBy("periodo")
                .agg(F.count("*"), *hash_sums)
                .collect()
            )

        current, desired = run_in_parallel(
            self.spark,
            lambda: collect_checksums(self.read()),
            lambda: collect_checksums(source_df),
        )
        changed_months = list({row.periodo for row in current ^ desired})
        if changed_months:
            self._replace(
                source_df.filter(in_months("periodo", changed_months)), changed_months
            )
        return changed_months

    def _replace(self, df: DataFrame, months: Iterable[Month]) -> None:
        """Overwrite the partitions in ``df`` and drop any of ``months`` that received no rows.

        Dynamic overwrite leaves those partitions untouched, so an observation tracks the months written.
        """
        observation = Observation()
        written_months = F.collect_set(F.struct("periodo")).alias("months")
        self._insert(self._arrange(df).observe(observation, written_months))
        for month in set(months) - {row.periodo for row in observation.get["months"]}:
            self._empty([month])
            self._drop([[month]])


def collect_distinct_months(df: DataFrame) -> list[Month]:
    """Collect the distinct ``periodo`` values, whose cardinality stays low regardless of row count."""
    return [row.periodo for row in df.select("periodo").distinct().collect()]
