"""The final listings that searches read: Parquet partitioned by post-id block.

An update brings enriched listings, new or changed. Only blocks in which one of
them differs from what is stored are written again, so the files of all other
blocks stay, and the same update twice writes nothing. Listings without a post id
are few and lie in blocks of their own, one for each day of processing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.functions.time import utc_date
from jobtide.sources.post_store import BLOCK, DEFAULT_BLOCK_BITS, block_of

COLUMNS = schemas.JOB_LISTINGS.fieldNames()
_FILE_SCHEMA = T.StructType([*schemas.JOB_LISTINGS.fields, T.StructField(BLOCK, T.LongType(), True)])


class FinalListingStore:
    """Final listings at ``path``, one row per ``listing_key``; a missing table is an empty one."""

    def __init__(self, spark: SparkSession, path: str, block_bits: int = DEFAULT_BLOCK_BITS):
        self.spark = spark
        self.path = path
        self.block_bits = block_bits

    def _block(self) -> Column:
        processed_on = F.unix_date(utc_date(F.col("processed_at")))
        return F.coalesce(block_of(F.col("post_id"), self.block_bits), -F.lit(1) - processed_on).cast("bigint")

    def _files(self) -> DataFrame:
        try:
            return self.spark.read.schema(_FILE_SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], _FILE_SCHEMA)

    def read(self) -> DataFrame:
        """Every final listing."""
        return self._files().select(*COLUMNS)

    def merged(self, listings: DataFrame) -> DataFrame:
        """All rows of the blocks that ``listings`` change, with the changes made.

        ``listings`` is used several times, so it should be a stored table. The blocks
        are gathered to the driver, one integer each.
        """
        rows = listings.select(*COLUMNS, self._block().alias(BLOCK))
        blocks = [r[0] for r in rows.select(BLOCK).distinct().collect()]
        stored = self._files().where(F.col(BLOCK).isin(blocks))
        old = stored.select(BLOCK, "listing_key", F.struct(*COLUMNS).alias("_old"))
        changed = rows.join(old, [BLOCK, "listing_key"], "left").where(~F.struct(*COLUMNS).eqNullSafe(F.col("_old")))
        touched = F.col(BLOCK).isin([r[0] for r in changed.select(BLOCK).distinct().collect()])
        kept = stored.where(touched).join(rows.select(BLOCK, "listing_key"), [BLOCK, "listing_key"], "left_anti")
        return kept.select(*COLUMNS, BLOCK).unionByName(rows.where(touched))

    def replace(self, merged: DataFrame) -> None:
        """Put whole blocks in place of the stored ones.

        The rows must be stored elsewhere. If the job breaks off while blocks are swapped,
        doing it again with the same rows completes it.
        """
        laid = merged.repartitionByRange(BLOCK, "post_id", "listing_key")
        laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(self.path)
