"""Language identification: known words first, ever shorter character n-grams for the rest.

Every word of a text votes with its log frequency in each language. A word never
seen in training is scored by its character n-grams of the longest length that
is known, from four characters down to one. The model is counted on all labelled
documents and knows what is not too rare in a language, so it fits every executor;
prediction reads all documents and whole texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import read_table, written

WORD = re.compile(r"[^\W\d_]+")
LONGEST_NGRAM = 4
FEWEST_COUNT = 3  # of a word or n-gram to be known
LEAST_SHARE = 1e-5  # of a language's words or n-grams, for one to be known
MAX_MEMORY = 500_000  # words whose score a task remembers
UNKNOWN = "und"


def ngrams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between spaces."""
    padded = f" {word} " if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language of words and of n-grams of each length (key 0: words)."""

    languages: list[str]
    tables: list[dict[str, np.ndarray]]
    memory: dict[str, bytes] = field(default_factory=dict)  # as bytes, a word's scores take a third of an array's memory

    def __getstate__(self):
        return self.__dict__ | {"memory": {}}

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language, backing off to shorter n-grams."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for n in range(LONGEST_NGRAM, 0, -1):
            found = [s for g in ngrams(word, n) if (s := self.tables[n].get(g)) is not None]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):  # "½" and "②" are no letters
            return UNKNOWN, 0.0
        memory = self.memory
        for word in {w for w in words if w not in memory}:
            memory[word] = self.word_scores(word).tobytes()
        scores = np.frombuffer(b"".join([memory[w] for w in words])).reshape(len(words), -1).sum(0)
        if len(memory) > MAX_MEMORY:
            memory.clear()
        chances = np.exp(scores - scores.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def parts_of(word: Column) -> Column:
    """Every word part a model counts, as (n, part): the word itself with n = 0, then its n-grams."""

    def grams(n: int) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" ")) if n > 1 else word
        starts = F.when(F.length(padded) >= n, F.sequence(F.lit(1), F.length(padded) - (n - 1)))
        parts = F.transform(starts, lambda i: F.struct(F.lit(n).alias("n"), F.substring(padded, i, F.lit(n)).alias("part")))
        return F.coalesce(parts, F.array().cast("array<struct<n:int,part:string>>"))

    whole = F.array(F.struct(F.lit(0).alias("n"), word.alias("part")))
    return F.concat(whole, *(grams(n) for n in range(1, LONGEST_NGRAM + 1)))


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled documents; rows with a null in either do not count.

    Words and n-grams of all these texts are counted. The model knows those that make
    up LEAST_SHARE of a language, so its size is bounded by the number of languages,
    however many texts there are.
    """
    known = labelled.where("text is not null and lang is not null")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counted = known.select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count"))
    parts = counted.select("lang", "count", F.inline(parts_of(F.col("word"))))
    sums = written(parts.groupBy("n", "part", "lang").agg(F.sum("count").alias("count")), "language-parts")
    sizes = written(sums.groupBy("n", "lang").agg(F.sum("count").alias("size")), "language-sizes")
    languages = sorted({row.lang for row in sizes.select("lang").distinct().collect()})
    place = {language: i for i, language in enumerate(languages)}
    totals = np.ones((LONGEST_NGRAM + 1, len(languages)))
    for row in sizes.collect():
        totals[row.n, place[row.lang]] += row["size"]
    frequent = (sums.join(F.broadcast(sizes), ["n", "lang"]).where(F.col("count") >= LEAST_SHARE * F.col("size"))
                .select("n", "part").distinct())
    found = sums.join(F.broadcast(frequent), ["n", "part"]).select("n", "part", "lang", "count").toArrow()
    counts: list[dict[str, np.ndarray]] = [{} for _ in totals]
    for n, part, language, count in zip(*(column.to_pylist() for column in found.columns)):
        counts[n].setdefault(part, np.zeros(len(languages)))[place[language]] = count
    # What is unseen counts the same for all, or languages with few texts would win unknown words.
    tables = [{part: np.log(c / total + 0.5 / total.max(initial=1)) for part, c in table.items() if c.sum() >= FEWEST_COUNT}
              for table, total in zip(counts, totals)]
    return LanguageModel(languages, tables)


def label_languages(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score",
                    text: str = "text") -> DataFrame:
    """``docs`` with the predicted language and its probability in two columns.

    ``docs`` must have no columns of these names. A null text, or one without a
    letter, gets ``und`` and 0. Rows and all other columns stay as they are. Only
    ``text``, which may be a field of a struct, leaves the JVM, and only the
    predictions come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    # Called nondeterministic, it is not worked out again for a filter on its result.
    predicted = F.arrow_udf(label, "language string, score double").asNondeterministic()
    labelled = docs.select("*", predicted(text).alias(language))
    return labelled.withColumn(score, F.col(language)["score"]).withColumn(language, F.col(language)["language"])


def held_out() -> Column:
    """A fifth of all documents, by a hash of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def keep_known_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """The documents of ``docs`` that have a language, with the predicted one where ``lang`` is null.

    ``model`` is by default learned from the documents that name their language.
    Texts without a letter go, null and empty ones included. Where no document names
    a language, all others stay as they are. Repeated rows stay; no other column changes.
    """
    model = model or fit_languages(docs)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    labelled = label_languages(docs.select(F.struct("*").alias("document")), model, text="document.text")
    given = [F.col(f"document.`{c}`") for c in docs.columns]
    return labelled.where(F.col("lang_pred") != UNKNOWN).select(
        *(F.coalesce(g, "lang_pred").alias("lang") if c == "lang" else g for c, g in zip(docs.columns, given)))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, tables_dir)
    model = fit_languages(docs.where(~held_out()))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
