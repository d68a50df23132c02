"""Tables of one workspace: a catalog database whose tables live under a shared folder.

Jobs write through here so that appends evolve the schema additively, reports replace their
content, a load that is repeated replaces what it wrote before, and a partitioned copy can be swapped
in under a table's name without losing rows.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.session import ensure_utc, path_exists, run_label, workspace_root


class SchemaConflict(ValueError):
    """An append would change the type of an existing column."""


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class Workspace:
    """A folder for lake objects and checkpoints plus a database for tables.

    ``create`` makes a new one for a single run of a job. ``open`` makes or finds a lasting one by its name: its
    tables are noted beside them, so a session whose catalog has forgotten them registers them again.
    """

    spark: SparkSession
    root: str
    database: str
    lasting: bool = False

    @classmethod
    def create(cls, spark: SparkSession, job: str, root: str | None = None) -> "Workspace":
        """A fresh workspace under ``root`` (default: the session's shared workspace folder)."""
        ensure_utc(spark)
        label = run_label(job)
        base = (root or workspace_root(spark)).rstrip("/") + "/" + label
        ws = cls(spark, base, label)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{label}` LOCATION '{base}/tables'")
        return ws

    @classmethod
    def open(cls, spark: SparkSession, name: str, root: str | None = None, database: str | None = None) -> "Workspace":
        """The lasting workspace ``name`` under ``root``, with the tables that earlier sessions left in it. The catalog
        knows them under ``database``, which is derived from the name and place unless given."""
        ensure_utc(spark)
        base = (root or workspace_root(spark)).rstrip("/") + "/" + name
        ws = cls(spark, base, database or f"{name}_{hashlib.sha256(base.encode()).hexdigest()[:8]}", lasting=True)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ws.database}` LOCATION '{base}/tables'")
        if path_exists(spark, ws.path("schemas")):
            for row in spark.read.text(ws.path("schemas", "*")).collect():
                note = json.loads(row.value)
                if not ws.exists(note["table"]):
                    ws._register(note)
        return ws

    def _note(self, table: str) -> None:
        """Write down a table's columns and place for later sessions."""
        if self.lasting:
            catalog = self.spark.catalog.listColumns(f"{self.database}.{table}")
            place = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").filter("col_name = 'Location'").first()["data_type"]
            note = {"table": table, "schema": self.table(table).schema.jsonValue(), "partitions": [c.name for c in catalog if c.isPartition], "location": place}
            (self.spark.createDataFrame([(json.dumps(note),)], "value string").coalesce(1)
             .write.mode("overwrite").text(self.path("schemas", table)))

    def _register(self, note: dict) -> None:
        parts = note["partitions"]
        by = f"PARTITIONED BY ({', '.join(map(quoted, parts))})" if parts else ""
        self.spark.sql(f"CREATE TABLE {self.name(note['table'])} ({_ddl(StructType.fromJson(note['schema']))}) USING parquet {by} LOCATION '{note['location']}'")
        if parts:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(note['table'])}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p.strip("/") for p in parts]])

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def register(self, table: str, path: str, partition_by: list[str] | None = None) -> DataFrame:
        """Name an existing Parquet folder as a table of this workspace."""
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        return self.table(table)

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's content (a report refresh)."""
        w = df.write.mode("overwrite").format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if self.lasting:
            w = w.option("path", self.path("tables", table))
        w.saveAsTable(self.name(table))
        self._note(table)
        return self.table(table)

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Append by column name, creating the table if absent.

        New columns are added to the table first; columns the batch lacks are filled with null;
        a column whose type differs from the table's raises ``SchemaConflict`` before any write.
        """
        if not self.exists(table):
            return self.overwrite(df, table, partition_by)
        self._widened(df, table).write.mode("append").format("parquet").insertInto(self.name(table))
        return self.table(table)

    def append_parts(self, df: DataFrame, table: str, partition_by: list[str]) -> DataFrame:
        """Append like ``append``, but in every partition that ``df`` has rows for, they replace what was there.

        A write that is repeated after a failure, or by mistake, then leaves the same table.
        """
        df = df.hint("rebalance", *partition_by)
        if not self.exists(table):
            return self.overwrite(df, table, partition_by)
        key = "spark.sql.sources.partitionOverwriteMode"
        rows, before = self._widened(df, table), self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            rows.write.mode("overwrite").format("parquet").insertInto(self.name(table))
        finally:
            self.spark.conf.set(key, before)
        return self.table(table)

    def clear_part(self, table: str, column: str, value: int | date | None) -> None:
        """Remove the rows whose first partition column, ``column``, is ``value``."""
        data = [f for f in self.table(table).schema.fields if f.name != column]
        rest = [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition and c.name != column]
        part = ", ".join([f"{quoted(column)} = {'NULL' if value is None else repr(str(value))}", *map(quoted, rest)])
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in data)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({part}) SELECT {nothing} WHERE false")

    def _widened(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` in the shape of ``table``, which first gets the columns it lacks."""
        schema = self.table(table).schema
        have = {f.name.lower() for f in schema.fields}
        align_to(df, schema)
        added = StructType([f for f in df.schema.fields if f.name.lower() not in have])
        if added.fields:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({_ddl(added)})")
            self._note(table)
        return align_to(df, self.table(table).schema)

    def partition_values(self, table: str, column: str) -> DataFrame:
        """``(value)``: the values of one partition column as text, from the catalog alone."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}")
        value = F.regexp_extract("partition", rf"(?:^|/){column}=([^/]*)", 1)
        return found.select(F.nullif(value, F.lit("__HIVE_DEFAULT_PARTITION__")).alias("value")).distinct()

    def swap_in(self, staged: str, target: str) -> None:
        """Give ``staged`` the name ``target``, keeping the original until row counts agree.

        Order: rename the original to a backup, rename the copy, register its partitions, compare
        counts, and only then drop the backup.  On a mismatch, or any failure after the first
        rename, the original gets its name back and the copy keeps its own.
        """
        backup = f"{target}__backup"
        expected = self.table(target).count()
        self.spark.sql(f"ALTER TABLE {self.name(target)} RENAME TO {self.name(backup)}")
        try:
            self.spark.sql(f"ALTER TABLE {self.name(staged)} RENAME TO {self.name(target)}")
            try:
                if self._partitioned(target):
                    self.spark.sql(f"MSCK REPAIR TABLE {self.name(target)}")
                self.spark.sql(f"REFRESH TABLE {self.name(target)}")
                got = self.table(target).count()
                if got != expected:
                    raise RuntimeError(f"swap of {target} aborted: {got} rows in the copy, {expected} expected")
            except Exception:
                self.spark.sql(f"ALTER TABLE {self.name(target)} RENAME TO {self.name(staged)}")
                raise
        except Exception:
            self.spark.sql(f"ALTER TABLE {self.name(backup)} RENAME TO {self.name(target)}")
            raise
        self.spark.sql(f"DROP TABLE {self.name(backup)}")
        self._note(target)

    def _partitioned(self, table: str) -> bool:
        return any(c.isPartition for c in self.spark.catalog.listColumns(f"{self.database}.{table}"))


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order: present ones, whatever their case, checked for type, absent ones null."""
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        own = have.get(f.name.lower())
        if own is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif own.dataType != f.dataType:
            raise SchemaConflict(f"column {f.name} is {own.dataType.simpleString()}, table has {f.dataType.simpleString()}")
        else:
            cols.append(F.col(quoted(own.name)).alias(f.name))
    return df.select(*cols)
