"""Readers for the library's tables, always with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.session import scratch_path


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the library's tables from ``tables_dir`` with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def scan_scoped(spark: SparkSession, path: str, namespace: str = "default",
                ancestor: str = "root", schema=schemas.TWEETS) -> DataFrame:
    """Rows of one storage scope (namespace and ancestor, case-sensitive).

    The scope predicate is a plain comparison on the scope columns, so it is
    pushed into the Parquet scan, and prunes partitions when the table is
    partitioned by scope.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.where((F.col("namespace") == F.lit(namespace)) & (F.col("ancestor") == F.lit(ancestor)))


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    It is worked out once, and the planner knows its true size when it chooses which side
    of a join to broadcast.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
