"""Finding and masking personal data, with DataFrame functions only.

Generators with loose patterns propose candidates, which may overlap: addresses
with an @ or a bracketed "at", dotted numbers, long runs of digits, phone numbers
with and without a plus sign. Candidates that meet the strict rules of their kind
(an address range for IP numbers, the check digit of payment cards, the length of
phone numbers) always count. All others count only if gradient-boosted trees over a
candidate's format and the characters around it score them high enough.

The trees learn from examples that some sign confirms or refutes: the strict rules;
whether an address ends in letters, as domains do and version numbers do not; for a
phone number without a plus sign, a bracketed area code or a word before it, such as
"call" or "order". Candidates without such a sign are no examples and are scored by
what they share with those that are. The score from which a kind counts is
calibrated: near every score above it, a given share of the examples must be confirmed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import bind, read_table, written

KINDS = ["email", "ip", "card", "phone"]
DISGUISED_AT, DISGUISED_DOT = (rf"\x20?[\[(]\x20?(?i:{word})\x20?[\])]\x20?" for word in ("at", "dot"))
# Kind, pattern and what a text must contain for it. Matches of one pattern never overlap. Where a part
# starts with (?:\G|(?<!x)), a match starts only where a run of x does, so long runs take linear time.
GENERATORS = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("email", r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++(?:@|" + DISGUISED_AT + r")[\p{L}\p{N}-]++"
              r"(?:(?:\.|" + DISGUISED_DOT + r")[\p{L}\p{N}-]++)++", r"@|(?i:[\[(]\x20?at\x20?[\])])"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    ("phone", r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", r"[0-9]{3}[\x20.-][0-9]{4}"),
]
PLAIN_EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+$"
# Words just before a number that tell whether it is a phone number.
PHONE_WORD = r"(?i)(?:tel|phone|fax|call|dial|mobile|cell)[^\p{L}\p{N}]{0,3}$"
NUMBER_WORD = r"(?i)(?<!\p{L})(?:order|invoice|ticket|part|item|isbn|serial|ref|id|no|nr)[^\p{L}\p{N}]{0,3}$"
CONTEXT = 12  # characters before a candidate that are looked at
FEWEST_DIGITS = 8  # of a number that is not an IP number
BLOCK = 256  # matches whose lengths are summed together
CONFIRMED = 0.5  # share of examples near a score that are confirmed, for candidates with that score to count
SCORE_STEPS = 10  # ranges of the score, from 0 to 1, in which that share is taken
SCORE_WEIGHT = 2  # examples that the score itself counts for in that share, so that one odd example decides nothing
CANDIDATES = ("array<struct<kind:string,start:int,end:int,sure:boolean,label:double,features:array<double>>>")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _check_digit(digits: Column) -> Column:
    """Whether the last digit is right by Luhn's rule."""

    def value(i: Column) -> Column:  # i counts from the right
        digit = F.substring(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.sequence(F.lit(0), F.char_length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _meets_rules(kind: str, match: Column) -> Column:
    digits = _digits(match)
    n = F.char_length(digits)
    if kind == "email":
        return F.rlike(match, F.lit(PLAIN_EMAIL))
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: bind(
            F.ltrim(part, F.lit("0")), lambda p: (F.char_length(p) <= 3) & (F.concat(F.lit("0"), F.left(p, F.lit(3))).cast("int") <= 255)))
    if kind == "card":
        return F.when(n.between(12, 19), _check_digit(digits)).otherwise(F.lit(False))
    return F.startswith(match, F.lit("+")) & n.between(9, 15)


def _label(kind: str, match: Column, before: Column) -> Column:
    """1 for a confirmed example, 0 for a refuted one, null where neither can be said."""
    sure = _meets_rules(kind, match)
    if kind == "email":
        return F.rlike(match, F.lit(r"\p{L}{2}$")).cast("double")
    if kind != "phone":
        return sure.cast("double")
    likely = F.startswith(match, F.lit("(")) | F.rlike(before, F.lit(PHONE_WORD))
    return (F.when(F.startswith(match, F.lit("+")), sure.cast("double")).when(likely, 1.0)
            .when(F.rlike(before, F.lit(NUMBER_WORD)), 0.0))


def _features(kind: str, match: Column, before: Column, after: Column) -> Column:
    """Format of a candidate, but for a plus sign or a disguise, and what stands beside it, as numbers."""
    if kind == "phone":
        match = F.ltrim(match, F.lit("+"))
    if kind == "email":
        match = F.regexp_replace(F.regexp_replace(match, DISGUISED_AT, "@"), DISGUISED_DOT, ".")

    def share(pattern: str, text: Column) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def holds(pattern: str, text: Column) -> Column:
        return F.rlike(text, F.lit(pattern)).cast("double")

    return F.array(
        F.lit(float(KINDS.index(kind))), F.char_length(match).cast("double"), share("[0-9]", match),
        share(r"\p{L}", match), F.char_length(F.substring_index(match, ".", -1)).cast("double"), holds("[0-9]$", match), share(r"[\x20-]", match), share(r"\.", match), share(r"[()]", match),
        holds(r"\s$|^$", before), holds(r"[\p{L}0-9]$", before), holds(r"^[\p{L}0-9]", after),
        holds("(?i)tel|phone|fax|call|dial|mobile|cell|mail|contact|card|visa|host|addr", before),
        holds(NUMBER_WORD, before))


def _generated(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """All candidates of one generator, left to right."""

    def total(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

    def placed(found: Column, gaps: Column, steps: Column, blocks: Column) -> Column:
        """``steps``: length of each match and the gap before it; ``blocks``: their sum before each block."""

        def candidate(match: Column, i: Column) -> Column:
            before = F.right(F.get(gaps, i), F.lit(CONTEXT))
            inside = total(F.slice(steps, i - i % BLOCK + 1, i % BLOCK))
            start = F.get(blocks, F.floor(i / BLOCK).cast("int")) + inside + F.char_length(F.get(gaps, i))
            return bind(start, lambda s: F.struct(
                F.lit(kind).alias("kind"), s.alias("start"), (s + F.char_length(match)).alias("end"),
                _meets_rules(kind, match).alias("sure"), _label(kind, match, before).alias("label"),
                _features(kind, match, before, F.left(F.get(gaps, i + 1), F.lit(1))).alias("features")))

        numbered = F.transform(found, lambda m, i: F.struct(m.alias("m"), i.alias("i")))
        if kind in ("card", "phone"):
            numbered = F.filter(numbered, lambda x: F.char_length(_digits(x["m"])) >= FEWEST_DIGITS)
        if (kind, pattern, hint) == GENERATORS[1]:  # the first generator finds the plain ones
            numbered = F.filter(numbered, lambda x: ~F.rlike(x["m"], F.lit(PLAIN_EMAIL)))
        return F.transform(numbered, lambda x: candidate(x["m"], x["i"]))

    def sums(steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int")),
                             lambda b: total(F.slice(steps, b * BLOCK + 1, BLOCK)))
        return F.aggregate(blocks, F.array(F.lit(0)), lambda acc, b: F.array_append(acc, F.element_at(acc, -1) + b))

    def located(found: Column) -> Column:
        return bind(F.split(text, pattern), lambda gaps: bind(
            F.transform(found, lambda m, i: F.char_length(m) + F.char_length(F.get(gaps, i))),
            lambda steps: bind(sums(steps), lambda blocks: placed(found, gaps, steps, blocks))))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.rlike(text, F.lit(hint)), bind(matches, located)).otherwise(F.array()).cast(CANDIDATES)


def candidates(text: Column) -> Column:
    """Everything in a text that may be personal data; an empty array for null.

    Places count characters from 0, ends are exclusive. ``sure`` tells whether a
    candidate meets the rules of its kind, ``label`` whether it is a confirmed (1)
    or refuted (0) example.
    """
    return F.concat(*(_generated(F.coalesce(text, F.lit("")), *generator) for generator in GENERATORS))


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    below = F.get(features, F.lit(split.featureIndex())) <= split.threshold()
    return F.when(below, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class CandidateModel:
    """Boosted trees that score candidates, and for each kind the score from which they count.

    ``found`` has an array column ``candidates``. Without both confirmed and
    refuted examples there is nothing to learn; then confirmed ones are chosen.
    Every example counts: four fifths of them for the trees, the others for the scores.
    Examples with the same features are one row, weighted by their number.
    """

    def __init__(self, found: DataFrame):
        rows = found.select(F.explode("candidates").alias("c")).select("c.*").where("label is not null")
        calibrates = F.pmod(F.xxhash64("kind", "start", "end", "features"), F.lit(5)) == 0
        examples = written(rows.groupBy("kind", "label", "features", calibrates.alias("calibrates")).agg(
            F.count("*").cast("double").alias("n")), "pii-training")
        self.trees, self.thresholds = [], {}
        learning = examples.where("not calibrates").withColumn("vector", array_to_vector("features"))
        if learning.select("label").distinct().count() < 2:
            return
        model = GBTClassifier(featuresCol="vector", weightCol="n", maxIter=8, maxDepth=3, stepSize=0.4, seed=1).fit(learning)
        self.trees = list(zip(model.treeWeights, (tree._call_java("rootNode") for tree in model.trees)))
        steps = F.least(F.floor(self.score(F.col("features")) * SCORE_STEPS), F.lit(SCORE_STEPS - 1))
        counted = examples.where("calibrates").groupBy("kind", steps.alias("step")).agg(F.sum(F.col("label") * F.col("n")), F.sum("n"))
        seen = {(kind, step): (confirmed, n) for kind, step, confirmed, n in counted.collect()}  # ten steps of four kinds
        for kind in KINDS:
            for step in reversed(range(SCORE_STEPS)):
                confirmed, n = seen.get((kind, step), (0, 0))
                expected = (step + 0.5) / SCORE_STEPS
                if (confirmed + SCORE_WEIGHT * expected) / (n + SCORE_WEIGHT) < CONFIRMED:
                    break
                self.thresholds[kind] = step / SCORE_STEPS

    def score(self, features: Column) -> Column:
        """How much a candidate looks like those that meet the rules, from 0 to 1."""
        margin = sum((weight * _tree(root, features) for weight, root in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def spans(self, found: Column) -> Column:
        """Sure candidates, and high-scored ones that overlap none of them, by start, then kind."""

        def added(c: Column, sure: Column) -> Column:
            enough = F.lit(False) if self.trees else F.coalesce(c["label"] == 1, F.lit(False))
            for kind, threshold in self.thresholds.items():
                enough = enough | ((c["kind"] == kind) & (self.score(c["features"]) >= threshold))
            return ~c["sure"] & enough & ~F.exists(sure, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

        def chosen(every: Column) -> Column:
            return bind(F.filter(every, lambda c: c["sure"]), lambda sure: F.concat(
                sure, F.filter(every, lambda c: added(c, sure))))

        order = F.array(*map(F.lit, KINDS))
        return F.array_distinct(F.sort_array(F.transform(bind(found, chosen), lambda c: F.struct(
            c["start"].alias("start"), F.array_position(order, c["kind"]).alias("order"), c["end"].alias("end"),
            c["kind"].alias("kind"), c["sure"].alias("sure")))))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans by the first one's kind."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        replaced = F.concat(done["text"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, replaced).otherwise(done["text"]).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.char_length(text)))))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; other columns, and null texts, stay as they are."""
    found = written(docs.select(F.struct("*").alias("document"), candidates(F.col("text")).alias("candidates")), "pii-candidates")
    spotted = found.select("document", CandidateModel(found).spans(F.col("candidates")).alias("spans"))
    text = masked(F.col("document.text"), F.col("spans")).alias("text")
    return spotted.select(*(text if c == "text" else F.col(f"document.`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the number of finds that meet the rules and the places of all finds."""
    docs = read_table(spark, tables_dir)
    found = written(docs.select("doc_id", candidates(F.col("text")).alias("candidates")), "pii-candidates")
    model = CandidateModel(found)
    spans = found.select("doc_id", model.spans(F.col("candidates")).alias("spans"))

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    sure = F.filter("spans", lambda s: s["sure"])
    return spans.select(
        "doc_id", *(_count(kind) for kind in KINDS),
        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["sure"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")
