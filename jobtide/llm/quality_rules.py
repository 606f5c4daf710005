"""Quality rules for documents, with DataFrame functions only.

Fixed rules come first: too few words, or mostly repeated ones. All other
documents are compared with their own kind. For every language and source the
minimum-covariance-determinant method finds the centre and covariance of the
most concentrated three quarters of the documents' statistics, so that junk
cannot pull the estimate towards itself, and documents whose Mahalanobis
distance from that centre is too large are rejected.

A few documents cannot show what is usual among them. The same is therefore
estimated for each language and for all documents, and every estimate is made as
if a fixed number of documents from the level above had joined its own. Small
groups are so judged mostly by their language, large ones by themselves.

The statistics are counted once into a small table; all estimation runs on it by
grouped sums and quantiles, which a dominant source cannot unbalance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import bind, read_table, split_words, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
CORE = 0.75  # share of a group that the estimate rests on
CONCENTRATIONS = 3  # times the core is chosen anew
CUTOFF = 30.0  # squared distance; a chi-squared variable of five degrees exceeds it once in 68,000
CHI2_MEDIAN = 4.35  # of five degrees
# Documents of the level above that join each group. Unusual documents that make up a share p of an estimate are
# at most (1 - p) / p away from it, so with 200 it takes seven in the core to pass as the group's own style.
JOINING = 200
LEVEL = ["level", "lang_key", "source_key"]  # level 0: all documents, 1: a language, 2: a language and source
# Each feature and the spread below which differences do not matter.
FEATURES = {"word_length": 0.1, "symbol_share": 0.05, "capital_share": 0.05, "duplicate_lines": 0.05, "repeated_words": 0.1}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three that occur at least twice in the text."""

    def starts_of_repeats(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(placed, lambda p: F.transform(F.filter(p, lambda x, k: (
            x["h"].eqNullSafe(F.when(k > 0, F.get(p, k - 1)["h"])) | x["h"].eqNullSafe(F.get(p, k + 1)["h"]))),
            lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def runs(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= 3, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - 3),
            lambda i: F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]))).otherwise(F.array().cast("array<bigint>"))

    return bind(bind(F.transform(words, lambda w: F.xxhash64(w)), runs), lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(bind(starts_of_repeats(r), covered)))


def with_counts(docs: DataFrame, prefix: str = "") -> DataFrame:
    """``docs`` with the counts of each text as ``<prefix><count>``.

    Words are split at ASCII white space; a null text has none. ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``capitals`` the letters A-Z.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = docs.withColumns({"_words": split_words(F.col("text")), "_lines": lines})

    def removed(characters: str) -> Column:
        return F.char_length(text) - F.char_length(F.translate(text, characters, ""))

    counts = {
        "n_words": F.size("_words"), "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": removed(SYMBOLS), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")), "capitals": removed("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    }
    return counted.withColumns({prefix + k: c.cast("bigint") for k, c in counts.items()}).drop("_words", "_lines")


def base_failed(prefix: str = "") -> Column:
    """Whether a text has too few words, or more than half of them repeated."""
    n = F.col(prefix + "n_words")
    return (n < MIN_WORDS) | (100 * F.col(prefix + "n_repeat_words") > MAX_REPEATED_PERCENT * n)


def features(prefix: str = "") -> dict[str, Column]:
    """The statistics compared, transformed so that ordinary texts spread evenly around their centre."""
    words, chars = (F.greatest(F.col(prefix + c), F.lit(1)) for c in ("n_words", "word_chars"))
    return {
        "word_length": F.log(chars / words),
        "symbol_share": F.sqrt(F.col(prefix + "n_symbols") / chars),
        "capital_share": F.sqrt(F.col(prefix + "capitals") / chars),
        "duplicate_lines": F.sqrt(F.col(prefix + "n_dup_lines") / words),
        "repeated_words": F.sqrt(F.col(prefix + "n_repeat_words") / words),
    }


def _triangle(covariance: dict[tuple[int, int], Column]) -> dict[str, Column]:
    """The lower triangular root of a covariance matrix (Cholesky), column by column."""
    root: dict[tuple[int, int], Column] = {}
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = covariance[i, j]
            for k in range(j):
                rest = rest - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
            root[i, j] = F.sqrt(rest) if i == j else rest / F.col(f"r{j}{j}")
    return {f"r{i}{j}": c for (i, j), c in root.items()}


def _with_levels_above(own: DataFrame, mixed: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """``own``, one row for each group of every level, with each level mixed into the one below it.

    ``mixed`` gives the new columns from the share of a group's own documents;
    in it ``above_<column>`` is the value of the level above.
    """
    share = F.col("n") / (F.col("n") + JOINING)
    levels = [own.where("level = 0")]
    for level, keys in ((1, []), (2, ["lang_key"])):
        above = levels[-1].select(*keys, *(F.col(c).alias(f"above_{c}") for c in own.columns if c not in LEVEL))
        rows = own.where(F.col("level") == level)
        joined = rows.join(above, keys) if keys else rows.crossJoin(above)
        levels.append(joined.withColumns(mixed(share)).select(own.columns))
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def _joined_moments(share: Column) -> dict[str, Column]:
    """Means and covariances of a group's own documents and those that join them."""
    n = len(FEATURES)
    apart = [F.col(f"m{i}") - F.col(f"above_m{i}") for i in range(n)]
    means = {f"m{i}": F.col(f"above_m{i}") + share * apart[i] for i in range(n)}
    return means | {f"c{i}{j}": share * F.col(f"c{i}{j}") + (1 - share) * (F.col(f"above_c{i}{j}") + share * apart[i] * apart[j])
                    for i in range(n) for j in range(i + 1)}


def _estimate(moments: DataFrame) -> DataFrame:
    """Centres and roots from the columns m<i> (means) and c<i><j> (covariances)."""
    spreads = list(FEATURES.values())
    covariance = {(i, j): F.col(f"c{i}{j}") + (F.lit(spreads[i] ** 2) if i == j else 0)
                  for i in range(len(spreads)) for j in range(i + 1)}
    for name, column in _triangle(covariance).items():  # each refers to those before it
        moments = moments.withColumn(name, column)
    return moments.select(*LEVEL, *(f"m{i}" for i in range(len(spreads))),
                          *(f"r{i}{j}" for i, j in covariance))


def distance(values: list[Column]) -> Column:
    """Squared Mahalanobis distance, given the centre and root of the row's group."""
    solved: list[Column] = []
    for i, value in enumerate(values):
        rest = value - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"r{i}{j}") * solved[j]
        solved.append(rest / F.col(f"r{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def group_keys() -> dict[str, Column]:
    """Language and source to group by; null counts as an empty string."""
    return {"lang_key": F.coalesce("lang", F.lit("")), "source_key": F.coalesce("source", F.lit(""))}


def fit_groups(counted: DataFrame) -> DataFrame:
    """Centre and covariance root of every language and source, one row each.

    ``counted`` has ``lang``, ``source`` and the counts of :func:`with_counts`.
    Documents that fail the fixed rules take no part. The estimate starts at the
    medians; then, several times, it is made anew from the nearest three quarters.
    """
    n = len(FEATURES)
    values = [F.col(f"f{i}") for i in range(n)]
    lang, source = group_keys().values()
    none = F.lit("")
    levels = F.array(*(F.struct(F.lit(k).alias("level"), a.alias("lang_key"), b.alias("source_key"))
                       for k, (a, b) in enumerate([(none, none), (lang, none), (lang, source)])))
    rows = counted.where(~base_failed()).select(
        F.explode(levels).alias("_level"), *(c.alias(f"f{i}") for i, c in enumerate(features().values())))
    rows = rows.select("_level.*", *values)

    def quantile(column: Column, share: float) -> Column:
        return F.percentile_approx(column, share, 1000)

    def estimated(moments: DataFrame) -> DataFrame:
        own = written(moments, "quality-moments")
        return written(_estimate(_with_levels_above(own, _joined_moments)), "quality-centres")

    estimate = estimated(rows.groupBy(LEVEL).agg(
        F.count("*").alias("n"), *(quantile(v, 0.5).alias(f"m{i}") for i, v in enumerate(values)),
        *(F.pow((quantile(v, 0.75) - quantile(v, 0.25)) / 1.35, 2).alias(f"c{i}{i}") for i, v in enumerate(values)),
        *(F.lit(0.0).alias(f"c{i}{j}") for i in range(n) for j in range(i))))
    for _ in range(CONCENTRATIONS):
        placed = rows.join(estimate, LEVEL).select(*LEVEL, *values, distance(values).alias("d"))
        limits = written(placed.groupBy(LEVEL).agg(quantile(F.col("d"), CORE).alias("limit")), "quality-limits")
        estimate = estimated(placed.join(limits, LEVEL).where("d <= limit").groupBy(LEVEL).agg(
            F.count("*").alias("n"), *(F.avg(v).alias(f"m{i}") for i, v in enumerate(values)),
            *(F.covar_pop(values[i], values[j]).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1))))
    # The core's covariance is too small; the median distance of all rows under it says by how much.
    scales = written(rows.join(estimate, LEVEL).groupBy(LEVEL).agg(F.count("*").alias("n"), F.greatest(
        F.lit(1.0), quantile(distance(values), 0.5) / CHI2_MEDIAN).alias("scale")), "quality-scales")
    scales = _with_levels_above(scales, lambda share: {
        "scale": F.pow("scale", share) * F.pow("above_scale", 1 - share)}).drop("n")
    return written(estimate.join(scales, LEVEL).where("level = 2").drop("level"), "quality-centres")


def kept(prefix: str = "") -> Column:
    """The verdict on a row joined with the estimate of its group; a group without one keeps its documents."""
    near = F.coalesce(distance(list(features(prefix).values())) <= CUTOFF * F.col("scale"), F.lit(True))
    return ~base_failed(prefix) & near


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the rules keep it."""
    docs = read_table(spark, tables_dir).select("doc_id", "text", "lang", "source")
    counted = written(with_counts(docs).drop("text"), "quality-counts")
    judged = counted.withColumns(group_keys()).join(fit_groups(counted), ["lang_key", "source_key"], "left")
    return judged.select("doc_id", *COUNTS, base_failed().alias("base_failed"), kept().alias("kept"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source`` and any others) that the rules keep, unchanged.

    Null and empty texts have too few words and go; a null language or source is one of its
    own. Repeated rows share their verdict. The documents are stored with their counts
    once, since the estimate needs all counts before the first verdict.
    """
    counted = written(with_counts(docs.select(F.struct("*").alias("document"), "text", "lang", "source")).drop("text"), "counted-documents")
    centres = fit_groups(counted.drop("document"))
    return (counted.withColumns(group_keys()).join(centres, ["lang_key", "source_key"], "left")
            .where(kept()).select("document.*"))
