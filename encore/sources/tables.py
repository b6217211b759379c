"""Parquet tables: the default storage of every input and intermediate."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.session import shuffle_partitions


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a path this run owns (replacing what the run wrote there)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table from ``path``."""
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back: cuts lineage and fixes non-deterministic columns.

    The written table also gives later joins an exact size to plan with.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def materialize_grouped(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like :func:`materialize`, with the files dealt by ``key``: grouping by it later needs no shuffle.

    Such tables are written by name.  The name is given up at once; the files stay.
    """
    spark = df.sparkSession
    name = f"grouped_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(shuffle_partitions(spark), key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
