"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.session import checkpoint_root, run_label


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until none of ``columns`` has it, whatever its case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own, not yet made, in the folder that driver and executors share."""
    return f"{checkpoint_root(spark)}/{run_label(name)}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: its lineage ends there, so a lost executor costs a
    reread and not the work behind it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
