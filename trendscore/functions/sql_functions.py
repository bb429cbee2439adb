"""SQL functions registered in a session, for use from ``spark.sql``.

``to_str_time(text)`` reads an event time with the lenient roll-over rule of
``times.lenient_timestamp`` (``2018-03-99 44:55:49`` is ``2018-06-08
20:55:49``) and returns null when the text does not start with
``Y-M-D h:m:s``.  It is a SQL function, so it stays a native expression inside
the query plan (constant-folded on literals, code-generated on columns).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TO_STR_TIME = r"""
CREATE OR REPLACE TEMPORARY FUNCTION to_str_time(t STRING)
RETURNS TIMESTAMP_NTZ
RETURN (
  SELECT CASE
    WHEN secs BETWEEN -62135596800 AND 253402300799
    THEN timestampadd(SECOND, secs, TIMESTAMP_NTZ '1970-01-01 00:00:00')
  END
  FROM (
    SELECT
      CAST(unix_date(add_months(
             try_to_date(concat(format_string('%04d', get(f, 0)), '-01-01'), 'yyyy-MM-dd'),
             CAST(CASE WHEN get(f, 1) BETWEEN 0 AND 120000 THEN get(f, 1) - 1 END AS INT))) AS BIGINT) * 86400
      + CAST(CASE WHEN get(f, 2) BETWEEN 0 AND 3700000 THEN get(f, 2) - 1 END AS BIGINT) * 86400
      + CASE WHEN get(f, 3) BETWEEN 0 AND 88000000 THEN get(f, 3) END * 3600
      + CASE WHEN get(f, 4) BETWEEN 0 AND 5300000000 THEN get(f, 4) END * 60
      + CASE WHEN get(f, 5) BETWEEN 0 AND 320000000000 THEN get(f, 5) END AS secs
    FROM (
      SELECT transform(
               split(regexp_extract(t, '^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+', 0), '[- :]'),
               x -> try_cast(x AS BIGINT)) AS f
    )
  )
)
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``to_str_time`` as a temporary function of the session."""
    spark.sql(TO_STR_TIME)
