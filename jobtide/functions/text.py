"""Text column expressions: vocabulary matching, tokens, words and links.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation (array lambdas run interpreted, but still in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide import vocab

# Post words: runs of ASCII letters and apostrophes.
WORD_PATTERN = "[A-Za-z']+"
# Entity tokens: runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# A link written in text: 'http' then non-whitespace up to the next whitespace.
URL_PATTERN = r"http[^ \t\n\r\f\x0B]+"
# Only whitespace, Unicode spaces included.
BLANK_PATTERN = r"(?U)^\s*$"


def vocabulary_regex(terms, unicode_case: bool = False) -> str:
    """Case-insensitive alternation of vocabulary terms.

    Without ``unicode_case`` only ASCII letters fold, as the vocabularies are
    ASCII; with it, accented letters fold too.
    """
    flags = "(?iu)" if unicode_case else "(?i)"
    return flags + vocab.alternation(terms)


def all_matches(text: Column, terms, unicode_case: bool = False) -> Column:
    """Every non-overlapping match in text order, as spelled; [] for null text."""
    found = F.regexp_extract_all(text, F.lit(vocabulary_regex(terms, unicode_case)), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def first_match(text: Column, terms, unicode_case: bool = False) -> Column:
    """Leftmost match as spelled, or null when there is none."""
    return F.nullif(F.regexp_extract(text, vocabulary_regex(terms, unicode_case), 0), F.lit(""))


def is_blank(value: Column) -> Column:
    """True when the string holds only whitespace (or nothing)."""
    return value.rlike(BLANK_PATTERN)


def is_empty_text(text: Column) -> Column:
    """Null or the empty string; whitespace-only text is not empty."""
    return text.isNull() | (text == F.lit(""))


def lower_links(urls: Column) -> Column:
    """Each link lower-cased whole, order and repeats kept; [] for null."""
    return F.coalesce(F.transform(urls, lambda u: F.lower(u)), F.array().cast("array<string>"))


def first_link(text: Column) -> Column:
    """First 'http...' run in the text, case kept; '' when there is none."""
    return F.coalesce(F.regexp_extract(text, URL_PATTERN, 0), F.lit(""))


def has_link(text: Column) -> Column:
    """True when a link is written in the text, its 'http' in any case."""
    return F.coalesce(text.rlike("(?i)" + URL_PATTERN), F.lit(False))


def _lower_ascii_items(items: Column) -> Column:
    """Lower-case every element of an array of space-free ASCII strings.

    Joining, lower-casing once and splitting again stays inside generated
    code, unlike a per-element lambda.
    """
    joined = F.array_join(items, " ")
    return F.when(F.size(items) > 0, F.split(F.lower(joined), " ")).otherwise(F.array().cast("array<string>"))


def words(text: Column, stopwords=vocab.STOPWORDS) -> Column:
    """Distinct lower-cased words of the text minus stopwords (null for null text).

    Words are extracted before lower-casing so that non-ASCII letters never
    turn into ASCII ones; the extracted words are pure ASCII.
    """
    raw = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    stop = F.array(*[F.lit(s) for s in sorted(set(stopwords))])
    return F.array_except(_lower_ascii_items(raw), stop)


def tokens(text: Column) -> Column:
    """Lower-cased Unicode letter-and-digit tokens, in text order."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def folded_tags(hashtags: Column) -> Column:
    """Hashtags lower-cased (null stays null)."""
    return F.transform(hashtags, lambda h: F.lower(h))


TAG_SEPARATOR = "\u0001"


def has_any_tag(hashtags: Column, tags=vocab.SEARCH_TAGS) -> Column:
    """True when some hashtag, lower-cased, equals one of ``tags``.

    The hashtags are joined with a control character, lower-cased once and
    split again, which keeps the test inside generated code.
    """
    wanted = F.array(*[F.lit(t.lower()) for t in tags])
    folded = F.split(F.lower(F.array_join(hashtags, TAG_SEPARATOR)), TAG_SEPARATOR)
    return F.coalesce(F.arrays_overlap(folded, wanted), F.lit(False))


def mentions(text: Column, phrase: str) -> Column:
    """True when the lower-cased text contains the lower-cased phrase."""
    return F.coalesce(F.lower(text).contains(phrase.lower()), F.lit(False))
