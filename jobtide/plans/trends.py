"""Trend jobs: words, links and pairs over posts, per run and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import filters, runs, sketches, trends
from jobtide.plans import sql_parts as _q
from jobtide.session import output_path
from jobtide.sources import text_files, trend_tables
from jobtide.sources.tables import read_table

RUN_TS = "2025-07-29 12:00:00"


def _tweets(spark, tables_dir):
    return read_table(spark, tables_dir, "tweets")


def post_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.post_words(_tweets(spark, tables_dir))


def post_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.post_word_pairs(_tweets(spark, tables_dir))


def post_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.post_urls(_tweets(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.word_counts(_tweets(spark, tables_dir))


def word_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.word_shares(_tweets(spark, tables_dir))


def url_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.url_counts(_tweets(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.pair_counts(_tweets(spark, tables_dir))


def score_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.scored_pairs(_tweets(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return trends.top_words(_tweets(spark, tables_dir), k)


def top_urls(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return trends.top_urls(_tweets(spark, tables_dir), k)


def top_word_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return trends.top_word_pairs(_tweets(spark, tables_dir), k)


def approx_distinct_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_words_per_day(_tweets(spark, tables_dir))


def approx_top_urls(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    return sketches.approx_top_urls(_tweets(spark, tables_dir), phi, eps)


def approx_pair_counts(spark: SparkSession, tables_dir: str, phi: float = 0.002, eps: float = 0.0002) -> DataFrame:
    return sketches.approx_pair_counts(_tweets(spark, tables_dir), phi, eps)


def write_trend_tables(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS, hours: int = 20,
                       k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Store the run's trend tables, then read the run's rows back."""
    posts = filters.recent_posts(_tweets(spark, tables_dir), run_ts, hours)
    folder = output_path(spark, out_dir, "trend_tables")
    paths = trend_tables.write_trend_tables(posts, folder, run_ts, k)
    return trend_tables.read_trend_run(spark, paths, run_ts, k)


def export_word_counts(spark: SparkSession, tables_dir: str, num_shards: int = 0,
                       out_dir: str | None = None) -> DataFrame:
    """Write word counts as 'word<TAB>count' text files and read them back."""
    path = output_path(spark, out_dir, "word_counts_text")
    text_files.export_word_counts(trends.word_counts(_tweets(spark, tables_dir)), path, num_shards)
    return text_files.read_word_counts(spark, path)


def replay_extract_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.replay_extract_runs(read_table(spark, tables_dir, "extract_runs"), _tweets(spark, tables_dir),
                                    read_table(spark, tables_dir, "job_listings"))


def trend_snapshots_per_run(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return runs.trend_snapshots_per_run(read_table(spark, tables_dir, "extract_runs"),
                                        _tweets(spark, tables_dir), k)


# Reference SQL (DuckDB) stating the results of the jobs above.
_PW = f"pw AS (SELECT post_id, unnest({_q.words('text')}) AS word FROM tweets)"
_WC = _PW + ", wc AS (SELECT word, count(*) AS count FROM pw GROUP BY word)"
_WS = _WC + ", ws AS (SELECT word, count / (SELECT count(*) FROM tweets) AS percent FROM wc)"
_PU = """pu AS (SELECT post_id, idx - 1 AS idx, lower(url) AS url FROM (
  SELECT post_id, unnest(urls) AS url, unnest(generate_series(1, len(urls))) AS idx FROM tweets)
  WHERE url IS NOT NULL)"""
_UC = _PU + ", uc AS (SELECT url, count(*) AS count FROM pu GROUP BY url)"
_PP = _PW + ", pp AS (SELECT a.post_id, a.word AS w1, b.word AS w2 FROM pw a JOIN pw b " \
            "ON a.post_id = b.post_id AND a.word < b.word)"
_PC = _PP + ", pc AS (SELECT w1, w2, count(*) AS count FROM pp GROUP BY w1, w2)"
_SP = _PC + """, ws AS (SELECT word, count(*) / (SELECT count(*) FROM tweets) AS percent FROM pw GROUP BY word),
sp AS (SELECT pc.w1, pc.w2, pc.count, pc.count * ln(least(1 / a.percent, 1 / b.percent)) AS log_weight
       FROM pc JOIN ws a ON pc.w1 = a.word JOIN ws b ON pc.w2 = b.word WHERE a.percent > 0 AND b.percent > 0)"""

POST_WORDS_SQL = f"WITH {_PW} SELECT post_id, word FROM pw"
POST_WORD_PAIRS_SQL = f"WITH {_PP} SELECT post_id, w1, w2 FROM pp"
POST_URLS_SQL = f"WITH {_PU} SELECT post_id, idx, url FROM pu"
WORD_COUNTS_SQL = f"WITH {_WC} SELECT word, count FROM wc"
WORD_SHARES_SQL = f"WITH {_WS} SELECT word, percent FROM ws"
URL_COUNTS_SQL = f"WITH {_UC} SELECT url, count FROM uc"
PAIR_COUNTS_SQL = f"WITH {_PC} SELECT w1, w2, count FROM pc"
SCORE_WORD_PAIRS_SQL = f"WITH {_SP} SELECT w1, w2, count, log_weight FROM sp"
TOP_WORDS_SQL = f"""WITH {_WS}
SELECT * FROM (SELECT row_number() OVER (ORDER BY percent DESC, word) AS rank, word, percent FROM ws)
WHERE rank <= 10"""
TOP_URLS_SQL = f"""WITH {_UC}
SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, url) AS rank, url, count FROM uc)
WHERE rank <= 10"""
TOP_WORD_PAIRS_SQL = f"""WITH {_SP}, r AS (SELECT w1, w2, count, round(log_weight, 6) AS log_weight FROM sp)
SELECT * FROM (SELECT row_number() OVER (ORDER BY log_weight DESC, w1, w2) AS rank, w1, w2, count, log_weight
               FROM r) WHERE rank <= 10"""
EXPORT_WORD_COUNTS_SQL = WORD_COUNTS_SQL

_RUNS = """runs AS (
  SELECT run_id, try_cast(run_ts || '+00' AS TIMESTAMPTZ) AS run_at, hours FROM extract_runs),
wp AS (
  SELECT r.run_id, t.post_id, t.text FROM runs r JOIN tweets t
    ON t.created_at IS NOT NULL AND date_trunc('second', t.created_at) > r.run_at - to_hours(r.hours)
   AND t.created_at <= r.run_at)"""
REPLAY_EXTRACT_RUNS_SQL = f"""WITH {_RUNS}
SELECT r.run_id, r.run_at,
       (SELECT count(*) FROM wp WHERE wp.run_id = r.run_id) AS window_posts,
       CASE WHEN r.run_at IS NULL THEN 0
            ELSE (SELECT count(*) FROM job_listings l WHERE l.processed_at = r.run_at) END AS stored,
       (SELECT count(*) FROM wp WHERE wp.run_id = r.run_id AND wp.post_id NOT IN
          (SELECT post_id FROM job_listings WHERE post_id IS NOT NULL)) AS missing
FROM runs r"""
TREND_SNAPSHOTS_PER_RUN_SQL = f"""WITH {_RUNS},
n AS (SELECT run_id, count(*) AS n FROM wp GROUP BY run_id),
w AS (SELECT run_id, unnest({_q.words('text')}) AS word FROM wp),
c AS (SELECT w.run_id, word, count(*) / any_value(n.n) AS percent FROM w JOIN n USING (run_id)
      GROUP BY w.run_id, word)
SELECT * FROM (SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY percent DESC, word) AS rank,
                      word, percent FROM c) WHERE rank <= 10"""
WRITE_TREND_TABLES_SQL = f"""WITH recent AS (
  SELECT * FROM tweets WHERE created_at IS NOT NULL
    AND date_trunc('second', created_at) > TIMESTAMPTZ '{RUN_TS}+00' - INTERVAL 20 HOUR),
pw AS (SELECT post_id, unnest({_q.words('text')}) AS word FROM recent),
ws AS (SELECT word, count(*) / (SELECT count(*) FROM recent) AS percent FROM pw GROUP BY word),
pu AS (SELECT lower(url) AS url FROM (SELECT unnest(urls) AS url FROM recent) WHERE url IS NOT NULL),
uc AS (SELECT url, count(*) AS count FROM pu GROUP BY url),
pc AS (SELECT a.word AS w1, b.word AS w2, count(*) AS count FROM pw a JOIN pw b
       ON a.post_id = b.post_id AND a.word < b.word GROUP BY a.word, b.word),
sp AS (SELECT pc.w1, pc.w2, round(pc.count * ln(least(1 / a.percent, 1 / b.percent)), 6) AS v
       FROM pc JOIN ws a ON pc.w1 = a.word JOIN ws b ON pc.w2 = b.word),
allk AS (
  SELECT 'word' AS kind, row_number() OVER (ORDER BY percent DESC, word) AS rank, word AS w1,
         NULL::VARCHAR AS w2, percent AS value FROM ws
  UNION ALL
  SELECT 'url', row_number() OVER (ORDER BY count DESC, url), url, NULL, count::DOUBLE FROM uc
  UNION ALL
  SELECT 'pair', row_number() OVER (ORDER BY v DESC, w1, w2), w1, w2, v FROM sp)
SELECT kind, rank, w1, w2, value, TIMESTAMPTZ '{RUN_TS}+00' AS ts FROM allk WHERE rank <= 10"""
