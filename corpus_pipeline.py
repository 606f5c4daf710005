"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, tables_dir)``. All but the last return
the columns of the documents table. ``run`` stores each stage's result and hands
it to the next one, so a stage works only on what its predecessors kept and a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm import language_id, packing, pii, quality_rules, simhash
from jobtide.llm.documents import discard, read_table, stored_tables, written


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without letters go."""
    return language_id.keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return pii.mask_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, placed in sequences of equal length."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables.

    What a stage stored is deleted once the next one's result is, so the shared folder
    holds two versions of the corpus at most, beside a stage's own tables.
    """
    docs, before = read_table(spark, tables_dir), []
    for name, stage in STAGES:
        with stored_tables() as stored:
            docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
        *used, result = stored
        discard(spark, before + used)
        before = [result]
    return docs
