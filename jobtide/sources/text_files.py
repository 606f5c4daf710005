"""Text-file sources and sinks: keyed lines in, word counts out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_text_lines(spark: SparkSession, path: str, out_path: str, namespace: str = "default",
                    ancestor: str = "root") -> DataFrame:
    """Store each line of the text files at ``path`` as one keyed record.

    Lines are kept as read (not trimmed). Every record gets a random UUID key
    and the scope, and the records are written partitioned by scope to
    ``out_path``; the stored records are returned.
    """
    lines = spark.read.text(path).select(F.col("value").alias("text"))
    records = lines.select(F.expr("uuid()").alias("record_key"), "text",
                           F.lit(namespace).alias("namespace"), F.lit(ancestor).alias("ancestor"))
    records.write.mode("append").partitionBy("namespace", "ancestor").parquet(out_path)
    stored = spark.read.schema(records.schema).parquet(out_path)
    return stored.where((F.col("namespace") == namespace) & (F.col("ancestor") == ancestor)).select(
        "record_key", "text", "namespace", "ancestor")


def export_word_counts(counts: DataFrame, path: str, num_shards: int = 0) -> None:
    """Write (word, count) rows as 'word<TAB>count' lines.

    ``num_shards`` fixes the number of files; 0 lets Spark choose.
    """
    lines = counts.select(F.concat_ws("\t", F.col("word"), F.col("count").cast("string")).alias("value"))
    if num_shards > 0:
        lines = lines.repartition(num_shards)
    lines.write.mode("overwrite").text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """(word, count) read back from 'word<TAB>count' lines."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(parts.getItem(0).alias("word"), parts.getItem(1).cast("bigint").alias("count"))
