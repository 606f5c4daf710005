"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.session import scratch_path

WHITESPACE = r"[\x20\x09-\x0D]+"  # what separates words, in Java's regular expressions


def read_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, with its stored schema."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, else in the folder TOKENIZER_DIR names.

    Executors open it themselves, so it must exist under that path on each of them.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it.

    A column named inside a lambda function may be worked out again for every
    element; as a lambda variable it is not.
    """
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """Words of a text between ASCII white space; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE), "")


_stored: ContextVar[list[str] | None] = ContextVar("stored_tables", default=None)


@contextmanager
def stored_tables() -> Iterator[list[str]]:
    """The paths of all tables that :func:`written` stores inside the block, in order."""
    paths: list[str] = []
    token = _stored.set(paths)
    try:
        yield paths
    finally:
        _stored.reset(token)


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that :func:`written` stored and that nothing reads any more."""
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` stored as Parquet in the shared scratch folder and read back.

    Later steps read the files, so a lost executor costs no recomputation, and
    the planner knows the table's true size when it chooses a join.
    """
    path = scratch_path(df.sparkSession, name)
    if (paths := _stored.get()) is not None:
        paths.append(path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
