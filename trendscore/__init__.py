"""Trend monitoring and alert scoring on Spark.

The package turns search logs and crawled articles into typed, day-partitioned
tables, ranks the words people search for, and scores monitored alerts 0-100 per
day from decayed event evidence.  Everything is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code runs in batch jobs
and in Structured Streaming queries.

Sub-packages:

* ``sources``   -- readers for the stored tables, message streams and stores.
* ``functions`` -- column expressions (time parsing, JSON decoding, scoring maths).
* ``operators`` -- table operators (decoding, evidence, scoring, word counts).
* ``sinks``     -- idempotent writers (day replacement, keyed updates, upserts).
* ``plans``     -- end-to-end batch jobs and reports.
* ``streaming`` -- streaming ingestion jobs and monitors.
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]
