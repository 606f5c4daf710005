"""jobtide: job listings from short social-media posts, as Spark DataFrame jobs.

The library ingests hiring posts (batch polls, backfills and streams), extracts
job titles, locations and links into listings, enriches listings with
organization and place names, answers searches by job and location, and ranks
trending words, links and word pairs.

Layout:

* ``jobtide.sources``    readers, normalizers and table stores (post store,
  listing store, trend tables, text files).
* ``jobtide.functions``  column expressions shared by the operators.
* ``jobtide.operators``  ``DataFrame -> DataFrame`` operators that compose
  with ``DataFrame.transform``.
* ``jobtide.plans``      runnable jobs over a folder of tables, one function
  of ``(spark, tables_dir)`` per job.
* ``jobtide.streaming``  Structured Streaming versions of ingest, extraction
  and trend counting.
"""

__version__ = "0.1.0"
