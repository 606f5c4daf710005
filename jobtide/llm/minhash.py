"""Document fingerprints by one-permutation MinHash, with DataFrame functions only.

Each run of five words is hashed once. The hash's top bits choose one of 128
bins, and a bin keeps its smallest hash. An empty bin borrows from a filled one,
chosen by a hash of both bins' numbers, so the choice is uniform and the same for
every text with the same filled bins (optimal densification). Four low-order
bits of every bin are packed into the fingerprint; chance agreement of these
bits is taken out of the likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.documents import bind, read_table, split_words, written

SHINGLE = 5
BIN_BITS = 7  # 128 bins
KEPT_BITS = 4  # of each bin; 16 bins fit a 64-bit number
ID_BLOCK = 512  # document ids that are looked through together for the next document


def _bin(hashed: Column) -> Column:
    """The bin of a hash, from -64 to 63."""
    return F.shiftright(hashed, 64 - BIN_BITS)


def fingerprint(text: Column) -> Column:
    """Eight 64-bit numbers holding the packed bins of a text.

    Words are split at ASCII white space. A text of fewer than five words is one
    run of all its words; a null or empty text is a run of none, so all texts
    without words have the same fingerprint.
    """
    half = 1 << (BIN_BITS - 1)
    low = (1 << KEPT_BITS) - 1

    def runs(hashes: Column) -> Column:
        n = F.size(hashes)
        return F.when(n < SHINGLE, F.array(F.xxhash64(hashes))).otherwise(F.transform(
            F.sequence(F.lit(0), n - SHINGLE), lambda i: F.xxhash64(*(hashes[i + k] for k in range(SHINGLE)))))

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(ordered, i - 1))))

    def borrowed(filled: Column, k: Column) -> Column:
        """Bits for an empty bin, from other places of the chosen hash than that hash's own bin shows."""
        place = F.pmod(k, F.lit(13)).cast("int") * 4
        choice = F.array_min(F.transform(filled, lambda x: F.xxhash64(k, _bin(x)).bitwiseAND(~low).bitwiseOR(
            F.call_function("shiftright", x, place).bitwiseAND(low))))
        return choice.bitwiseAND(low)

    def all_bins(filled: Column) -> Column:
        """The bits of every bin in order: sorted as one number with the bin, which packing then ignores."""
        everything = F.array(*(F.lit(k).cast("bigint") for k in range(-half, half)))
        empty = F.array_except(everything, F.transform(filled, lambda x: _bin(x)))
        return F.sort_array(F.concat(
            F.transform(filled, lambda x: _bin(x) * (low + 1) + x.bitwiseAND(low)),
            F.transform(empty, lambda k: k * (low + 1) + borrowed(filled, k))))

    def packed(values: Column) -> Column:
        per_number = 64 // KEPT_BITS
        return F.transform(
            F.sequence(F.lit(0), F.lit(2 * half // per_number - 1)),
            lambda w: F.aggregate(F.slice(values, w * per_number + 1, per_number), F.lit(0).cast("bigint"),
                                  lambda acc, v: F.shiftleft(acc, KEPT_BITS).bitwiseOR(v.bitwiseAND(low))))

    hashes = F.transform(split_words(text), lambda w: F.xxhash64(w))
    filled = bind(hashes, lambda h: bind(F.sort_array(runs(h)), smallest))
    return bind(bind(filled, all_bins), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common five-word runs (0 to 1) of two fingerprints."""
    ones = F.lit(0x1111111111111111)

    def differing(x: Column) -> Column:
        """Bins that differ in a number: any of four bits set."""
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(either.bitwiseOR(F.shiftrightunsigned(either, 2)).bitwiseAND(ones))

    different = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)
    chance = 1 / (1 << KEPT_BITS)
    agreeing = 1 - different / F.lit(1 << BIN_BITS)
    return F.greatest(F.lit(0.0), (agreeing - chance) / (1 - chance))


def as_text(numbers: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits, one for each bin."""
    return F.lower(F.array_join(F.transform(numbers, lambda n: F.lpad(F.hex(n), 16, "0")), ""))


def with_next_document(docs: DataFrame, columns: list[str], derived: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` and, as ``next_<column>``, the given columns of the document with the next lower id.

    The lowest document is followed by the highest, a null id counts as the
    lowest, and rows that share an id follow each other in the order of the given
    columns. ``docs`` needs ``doc_id`` and these columns only; ``derived`` adds columns
    worked out from them, and those of the next document. Documents are compared within blocks
    of ids; the first document of each block also joins the block above it, so no row
    looks beyond its own block. Which block follows which is found within ranges of
    blocks in the same way, so sparse ids need no large window either.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id"), F.lit(-(1 << 62))))
    block = F.floor(F.col("_key") / ID_BLOCK)

    firsts = keyed.groupBy(block.alias("_block")).agg(F.max("_key").alias("_first"))
    firsts = written(firsts.repartitionByRange(F.desc("_block")).withColumn("_range", F.spark_partition_id()), "id-blocks")
    tops = firsts.groupBy("_range").agg(F.max("_first").alias("_top"))
    falling = Window.orderBy("_range")  # one row for each partition
    whole = falling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select("_range", F.coalesce(F.lead("_top").over(falling), F.first("_top").over(whole)).alias("_below"))
    in_range = Window.partitionBy("_range").orderBy(F.desc("_block"))
    follows = written(
        firsts.withColumn("_lead", F.lead("_first").over(in_range)).join(tops, "_range")
        .select("_block", F.coalesce("_lead", "_below").alias("_key")), "block-order")

    own = keyed.withColumns({"_block": block, "_guest": F.lit(False)})
    guests = keyed.join(follows, "_key").withColumn("_guest", F.lit(True)).select(own.columns)
    order = Window.partitionBy("_block").orderBy("_guest", F.desc("_key"), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in [*columns, *(derived or {})]}
    rows = own.unionByName(guests).withColumns(derived or {})
    return rows.withColumns(following).where("not _guest").drop("_key", "_block", "_guest")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, and how alike they are.

    The edited text ends, in place of its second half, with the start of the next
    document's text (in descending order of ids).
    """
    docs = read_table(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(docs, ["text"], {"fp": fingerprint(F.col("text"))})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    # A generated row keeps the long expressions below from being worked out once for each use.
    rows = pairs.select("doc_id", n.cast("bigint").alias("n_chars"), "fp", "next_fp", edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", "fp", "next_fp", F.explode(F.array(F.struct(
        F.sha2("edited", 256).alias("sha256"), fingerprint(F.col("edited")).alias("fp")))).alias("e"))
    return rows.select(
        "doc_id", "n_chars", F.col("e.sha256").alias("edited_sha256"),
        as_text(F.col("fp")).alias("fingerprint"), as_text(F.col("e.fp")).alias("edited_fingerprint"),
        likeness(F.col("fp"), F.col("e.fp")).alias("near_edited"), likeness(F.col("fp"), F.col("next_fp")).alias("near_next"))
