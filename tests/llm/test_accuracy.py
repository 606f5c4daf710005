"""Learned and estimated results against labels that were held out, and against exact values."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import language_id, minhash, quality_classifier, quality_rules
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.01")


def test_languages_of_held_out_documents(spark, tables_dir):
    given = spark.read.parquet(f"{tables_dir}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = language_id.predicted_languages(spark, tables_dir).where("held_out and lang_pred != 'und'").join(given, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_quality_of_held_out_documents(spark):
    tables_dir = os.path.join(data_root(), "sf0.1")  # a thousand held-out labels; the smaller tables have under a hundred
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    found = quality_classifier.quality_scores(spark, tables_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert len(found) > 500 and (found.quality == found.predicted).mean() > 0.95
    bad, good = (found.score[found.quality == q].to_numpy() for q in (0, 1))
    assert (good[:, None] > bad).mean() > 0.97  # a good one scores higher than a bad one


def test_likeness_is_close_to_the_exact_share_of_common_runs(spark):
    draw = random.Random(21)
    rows = []
    for k in range(200):
        words = [str(draw.random()) for _ in range(draw.randint(200, 500))]
        cut = len(words) * k // 200
        other = words[:cut] + [str(draw.random()) for _ in range(len(words) - cut)]
        runs = [{tuple(w[i:i + minhash.SHINGLE]) for i in range(len(w) - minhash.SHINGLE + 1)} for w in (words, other)]
        rows.append((" ".join(words), " ".join(other), len(runs[0] & runs[1]) / len(runs[0] | runs[1])))
    pairs = spark.createDataFrame(rows, "a string, b string, exact double")
    found = pairs.select(minhash.likeness(*(minhash.fingerprint(F.col(c)) for c in "ab")).alias("near"), "exact").toPandas()
    off = found.near - found.exact
    assert off.abs().mean() < 0.04 and abs(off.mean()) < 0.015  # 128 bins: a standard error of at most 0.044


def test_verdict_equals_distance_from_the_clean_documents(spark):
    """The robust estimate from a mixture judges like the plain mean and covariance of its clean part."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 9))) for _ in range(3000)]

    def text(noise):
        return " ".join(w + "#" * (draw.random() < noise) for w in draw.choices(vocabulary, k=draw.randint(80, 300)))

    texts = [text(draw.uniform(0, 0.05)) for _ in range(900)] + [text(draw.uniform(0.1, 1)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string")
    counted = quality_rules.with_counts(docs).drop("text")
    values = counted.select("doc_id", *(c.alias(n) for n, c in quality_rules.features().items())).toPandas().set_index("doc_id").sort_index().to_numpy()
    clean = values[:900]
    covariance = np.cov(clean.T) + np.diag(np.square(list(quality_rules.FEATURES.values())))
    apart = values - clean.mean(0)
    squared = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(covariance), apart)
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).select("doc_id").collect()}
    for i, d in enumerate(squared):
        if not quality_rules.CUTOFF / 1.5 < d < quality_rules.CUTOFF * 1.5:  # the two estimates differ a little
            assert (i in kept) == (d < quality_rules.CUTOFF), (i, d)
    assert set(range(900)) <= kept and len(kept) < 1050
