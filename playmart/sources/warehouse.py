"""The warehouse: seven managed Parquet tables in one catalog database.

* ``create_tables`` creates any missing table and leaves existing ones (and
  their rows) alone.
* ``drop_tables`` drops tables that exist; dropping a managed table removes
  its files, and a missing table is no error.
* ``append`` only ever appends.  It selects the table's columns by name,
  casts them to the declared types and guards the declared rules (NOT NULL
  columns, text width in UTF-8 bytes) inside the write's own tasks, so a
  violation fails the write before anything is committed.
* Stored layout follows each table's distribution and sort keys: a table with
  both is bucketed by the distribution key and sorted by the sort key inside
  every bucket; a table with only a sort key is written sorted within each
  file, which gives Parquet min/max statistics for data skipping.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.quality import require_not_null, require_width
from playmart.schemas import TableSpec

# Ending of the name under which a table's replacement is written.
_REPLACEMENT = "replacement"


class Warehouse:
    """Managed tables of one database, created at a location the caller picks."""

    def __init__(self, spark: SparkSession, database: str = "playmart",
                 location: str | None = None, buckets: int = 16):
        self.spark = spark
        self.database = database
        self.location = location
        self.buckets = buckets

    # --- names and catalog --------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def create_database(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # --- DDL ----------------------------------------------------------------
    def layout_clause(self, spec: TableSpec) -> str:
        if spec.dist_key and spec.sort_key:
            return (f" CLUSTERED BY (`{spec.dist_key}`) SORTED BY (`{spec.sort_key}`)"
                    f" INTO {self.buckets} BUCKETS")
        return ""

    def create_tables(self, specs: Iterable[TableSpec] = schemas.ALL_TABLES) -> None:
        self.create_database()
        for spec in specs:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} "
                           f"({spec.ddl()}) USING parquet{self.layout_clause(spec)}")

    def drop_tables(self, specs: Iterable[TableSpec] = schemas.ALL_TABLES) -> list[tuple[str, bool]]:
        """Drop the tables; returns (table_name, existed_before) per table."""
        result = []
        for spec in specs:
            existed = self.exists(spec.name)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")
            result.append((spec.name, existed))
        return result

    def reset(self, include_staging: bool = True) -> None:
        """Drop and re-create the tables; the staging tables only if asked."""
        specs = schemas.ALL_TABLES if include_staging else schemas.STAR_TABLES
        self.drop_tables(specs)
        self.create_tables(schemas.ALL_TABLES)

    # --- writes -------------------------------------------------------------
    def checked(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Rows in the table's column order and types, with its rules guarded."""
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in spec.schema.fields])
        return require_width(require_not_null(typed, spec.required, spec.name),
                             spec.widths, spec.name)

    def prepare(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Checked rows, placed for the table's layout.

        Rows of a bucket are brought together first, so a write makes a few files a bucket
        and not one for each task and bucket; a bucket too large for a task is divided.
        """
        guarded = self.checked(spec, df)
        if spec.dist_key and spec.sort_key:
            bucket = F.pmod(F.hash(spec.dist_key), F.lit(self.buckets))
            return guarded.withColumn("__bucket", bucket).hint("rebalance", "__bucket").drop("__bucket")
        return guarded.sortWithinPartitions(spec.sort_key) if spec.sort_key else guarded

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; never overwrites.  Fails, leaving the table unchanged, on a rule violation."""
        self._write(schemas.BY_NAME[name], self.qualified(name), df)

    def _write(self, spec: TableSpec, table: str, df: DataFrame) -> None:
        self.prepare(spec, df).write.insertInto(table, overwrite=False)

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table beside the declared ones, which must not exist yet, and read it back."""
        self.create_database()
        df.write.saveAsTable(self.qualified(name))
        return self.table(name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Let the table hold exactly these rows, which may be read from it.

        They are written to a table beside it, which then takes its name.  Whenever the run
        stops, either the old or the new table is whole; ``finish_replacements`` tells which.
        """
        spec, beside = schemas.BY_NAME[name], self.qualified(f"{name}_{_REPLACEMENT}")
        self.spark.sql(f"DROP TABLE IF EXISTS {beside}")
        self.spark.sql(f"CREATE TABLE {beside} ({spec.ddl()}) USING parquet{self.layout_clause(spec)}")
        self._write(spec, beside, df)
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.finish_replacements()

    def finish_replacements(self) -> None:
        """Complete replacements that were stopped after the old table was dropped, and discard those stopped before."""
        for spec in schemas.ALL_TABLES:
            beside = f"{spec.name}_{_REPLACEMENT}"
            if self.exists(beside) and self.exists(spec.name):
                self.spark.sql(f"DROP TABLE {self.qualified(beside)}")
            elif self.exists(beside):
                self.spark.sql(f"ALTER TABLE {self.qualified(beside)} RENAME TO {self.qualified(spec.name)}")
