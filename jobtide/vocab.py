"""Default vocabularies of the extraction and trend operators.

Every operator takes its vocabulary as an argument; these are the defaults.
In title and city terms, ``~`` stands for one optional whitespace character
and ``+`` for one or more whitespace characters (space, tab, line feed,
carriage return, form feed, vertical tab).
"""

from __future__ import annotations

import re
import string

# Job titles looked for in post text, in match priority order.
JOB_TITLES = (
    "sales", "developer", "full~stack~engineer", "associate", "teacher", "chef",
    "dev~ops", "marketing", "recruiter", "media", "product~manager", "director",
    "software~engineer", "vice~president/",
)

# Bay Area cities looked for in post text, in match priority order, and the
# location used when a post names none.
CITIES = (
    "san~francisco", "san~jose", "oakland", "berkley", "palo+alto",
    "mountain~view", "cupertino", "fremont", "sunnyvale", "sacramento",
)
DEFAULT_CITY = "San Francisco"

# The smaller vocabularies of the basic (prototype) extraction.
BASIC_JOB_TITLES = ("sales", "developer")
BASIC_CITIES = ("san~josé", "san~jose")
BASIC_DEFAULT_CITY = "San Jose"

# Hashtags of the hiring search, case-folded, and the cities it is run for.
SEARCH_TAGS = ("hiring", "resume", "jobsearch", "careers", "nowhiring")
POLL_CITY = "San Francisco"
BACKFILL_CITIES = ("Palo Alto", "Mountain View", "cupertino")

# Words left out of word and pair trends: every single letter a to z, plus these.
STOPWORDS = tuple(string.ascii_lowercase) + (
    "amp", "an", "and", "are", "as", "at", "be", "been", "but", "by", "co", "do",
    "for", "has", "have", "he", "her", "his", "https", "if", "in", "is", "it",
    "me", "my", "no", "not", "of", "on", "or", "rt", "she", "so", "than", "that",
    "the", "they", "this", "to", "us", "was", "we", "what", "with", "you", "your",
    "who", "when", "via",
)

# Whitespace as the title and city terms understand it.
WHITESPACE_CLASS = r"[ \t\n\r\f\x0B]"

# Search wildcards of the front end.
ANY_JOB = "Anything"
ANY_LOCATION = "Bay Area"


def term_pattern(term: str) -> str:
    """Regex body for one vocabulary term (``~`` and ``+`` expanded)."""
    out = []
    for ch in term:
        if ch == "~":
            out.append(WHITESPACE_CLASS + "?")
        elif ch == "+":
            out.append(WHITESPACE_CLASS + "+")
        else:
            out.append(re.escape(ch))
    return "".join(out)


def alternation(terms) -> str:
    """One capturing alternation of all terms, earlier terms first."""
    return "(" + "|".join(term_pattern(t) for t in terms) + ")"


def ascii_caseless(pattern: str) -> str:
    """Spell out ASCII case-insensitivity letter by letter.

    Useful for engines whose ``(?i)`` folds non-ASCII letters as well.
    Only letters outside character classes and escapes are expanded.
    """
    out = []
    in_class = False
    escaped = False
    for ch in pattern:
        if escaped:
            out.append(ch)
            escaped = False
        elif ch == "\\":
            out.append(ch)
            escaped = True
        elif ch == "[":
            in_class = True
            out.append(ch)
        elif ch == "]":
            in_class = False
            out.append(ch)
        elif not in_class and ch.isascii() and ch.isalpha():
            out.append(f"[{ch.lower()}{ch.upper()}]")
        else:
            out.append(ch)
    return "".join(out)
