"""Fragments of the DuckDB reference SQL kept beside each job.

The reference queries state each job's result in plain SQL over the tables
registered as views under their own names; the test suite checks the Spark
jobs against them. Patterns are spelled for RE2, whose ``(?i)`` also folds
non-ASCII letters, so ASCII-only case folding is written out letter by letter.
"""

from __future__ import annotations

from jobtide import vocab

WS = r"[ \t\n\r\f\x0B]"
BLANK = (r"^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
         r"\x{202F}\x{205F}\x{3000}]*$")
TITLES_RE = vocab.ascii_caseless(vocab.alternation(vocab.JOB_TITLES))
CITIES_RE = vocab.ascii_caseless(vocab.alternation(vocab.CITIES))
BASIC_TITLES_RE = vocab.ascii_caseless(vocab.alternation(vocab.BASIC_JOB_TITLES))
BASIC_CITIES_RE = "(?i)" + vocab.alternation(vocab.BASIC_CITIES)
URL_RE = r"http[^ \t\n\r\f\x0B]+"
STOP = "[" + ", ".join(f"'{w}'" for w in sorted(set(vocab.STOPWORDS))) + "]"
TAGS = "(" + ", ".join(f"'{t}'" for t in vocab.SEARCH_TAGS) + ")"


def titles(text: str, pattern: str = TITLES_RE) -> str:
    return f"coalesce(regexp_extract_all({text}, '{pattern}', 0), []::VARCHAR[])"


def location(text: str, city: str) -> str:
    return (f"CASE WHEN {text} IS NULL OR {text} = '' THEN {city} "
            f"WHEN {city} IS NOT NULL AND NOT regexp_matches({city}, '{BLANK}') THEN {city} "
            f"ELSE coalesce(nullif(regexp_extract({text}, '{CITIES_RE}', 0), ''), '{vocab.DEFAULT_CITY}') END")


def links(urls: str) -> str:
    return f"coalesce(list_transform({urls}, lambda u: lower(u)), []::VARCHAR[])"


def first_link(text: str) -> str:
    return f"coalesce(regexp_extract({text}, '{URL_RE}', 0), '')"


def words(text: str) -> str:
    raw = f"list_transform(regexp_extract_all({text}, '[A-Za-z'']+', 0), lambda w: lower(w))"
    return f"list_filter(list_distinct({raw}), lambda w: NOT list_contains({STOP}, w))"


def has_tag(hashtags: str) -> str:
    return f"coalesce(len(list_filter({hashtags}, lambda h: lower(h) IN {TAGS})) > 0, false)"


def mentions(text: str, phrase: str) -> str:
    return f"coalesce(contains(lower({text}), '{phrase.lower()}'), false)"


def listing_select(run_ts: str) -> str:
    return (f"post_id, coalesce(text, '') AS text, {titles('text')} AS job_titles, "
            f"coalesce(author, '') AS company, {location('text', 'city')} AS location, "
            f"{links('urls')} AS job_urls, TIMESTAMPTZ '{run_ts}+00' AS processed_at")


# Entity picks per post and the listings they enrich.
PICKS_CTE = """picks AS (
  SELECT post_id,
         coalesce(max({'p': pos, 'n': name}) FILTER (WHERE type = 'ORGANIZATION').n, '') AS org,
         coalesce(max({'p': pos, 'n': name}) FILTER (WHERE type = 'LOCATION').n, '') AS loc
  FROM entity_mentions GROUP BY post_id)"""

FINAL_CTE = PICKS_CTE + """,
final AS (
  SELECT l.listing_key, l.post_id, l.text, l.job_titles,
         CASE WHEN p.post_id IS NOT NULL AND p.org <> '' THEN p.org ELSE l.company END AS company,
         CASE WHEN l.location IS NULL AND p.post_id IS NOT NULL THEN p.loc ELSE l.location END AS location,
         l.job_urls, l.processed_at, l.namespace, l.ancestor
  FROM job_listings l LEFT JOIN picks p ON l.post_id = p.post_id)"""

# Status bodies flattened into posts.
STATUS_TIME = ("try_strptime(json_extract_string(body, '$.created_at'), '%a %b %d %H:%M:%S +0000 %Y')"
               "::TIMESTAMP AT TIME ZONE 'UTC'")
PARSED_CTE = f"""parsed AS (
  SELECT fetch_id, fetched_at, body, json_valid(body) AS valid,
         CASE WHEN json_valid(body) AND json_type(body, '$.id') IN ('UBIGINT', 'BIGINT')
              THEN json_extract(body, '$.id')::BIGINT END AS post_id,
         json_extract_string(body, '$.text') AS text,
         json_extract_string(body, '$.user.screen_name') AS author,
         coalesce(json_extract_string(body, '$.entities.hashtags[*].text'), []::VARCHAR[]) AS hashtags,
         coalesce(json_extract_string(body, '$.entities.urls[*].expanded_url'), []::VARCHAR[]) AS urls,
         CASE WHEN json_type(body, '$.place') IS NULL OR json_type(body, '$.place') = 'NULL' THEN ''
              ELSE json_extract_string(body, '$.place.country') END AS country,
         CASE WHEN json_type(body, '$.place') IS NULL OR json_type(body, '$.place') = 'NULL' THEN ''
              ELSE json_extract_string(body, '$.place.name') END AS city,
         CASE WHEN json_valid(body) THEN {STATUS_TIME} END AS created_at
  FROM status_feed),
normalized AS (SELECT * FROM parsed WHERE valid AND post_id IS NOT NULL)"""
