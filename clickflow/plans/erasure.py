"""Erase users who ask for it from all click data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import trim_control
from clickflow.session import run_dir
from clickflow.sources.tables import read_table, table_path

TABLES = ("page_views", "user_actions", "click_lines")

ERASED_ROWS_SQL = r"""
WITH rows AS (
  SELECT 'page_views' AS table_name, user_name FROM page_views
  UNION ALL SELECT 'user_actions', user_id FROM user_actions
  UNION ALL SELECT 'click_lines', regexp_replace(split_part(value, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM click_lines
), names AS (SELECT unnest(['mirelo', 'Tavi']) AS user_name),
tables AS (SELECT unnest(['page_views', 'user_actions', 'click_lines']) AS table_name)
SELECT t.table_name, n.user_name,
       (SELECT count(*) FROM rows r WHERE r.table_name = t.table_name AND r.user_name = n.user_name) AS erased_rows,
       (SELECT count(*) FROM rows r WHERE r.table_name = t.table_name
          AND coalesce(r.user_name NOT IN (SELECT user_name FROM names), true)) AS kept_rows
FROM tables t, names n
"""


def owner(table: str) -> Column:
    """The user that a row of ``table`` belongs to; null for a message without text.

    A message that cannot be parsed still belongs to the user that it starts with.
    """
    if table == "click_lines":
        return trim_control(F.substring_index("value", ",", 1))
    return F.col("user_id" if table == "user_actions" else "user_name")


def erase(spark: SparkSession, folder: str, out: str, users: Sequence[str]) -> DataFrame:
    """Write the click tables in ``folder`` to ``out`` without the rows of ``users``, and report them.

    Names compare exactly. The given tables stay as they are. A run that fails
    half-way has written nothing that a new run, to a new folder, depends on.
    Returns one row per table and user: ``erased_rows``, and the ``kept_rows`` of
    the table written.
    """
    names = list(dict.fromkeys(users))
    listed = spark.createDataFrame([(name,) for name in names], "user_name string")
    reports = []
    for table in TABLES:
        rows, whose = read_table(spark, folder, table), owner(table)
        asked = F.coalesce(whose.isin(names), F.lit(False))
        rows.where(~asked).write.parquet(table_path(out, table))
        erased = rows.where(asked).groupBy(whose.alias("user_name")).agg(F.count(F.lit(1)).alias("n"))
        kept = read_table(spark, out, table).agg(F.count(F.lit(1)).alias("kept_rows"))
        reports.append(
            listed.join(erased, "user_name", "left")
            .crossJoin(F.broadcast(kept))
            .select(F.lit(table).alias("table_name"), "user_name", F.coalesce("n", F.lit(0)).alias("erased_rows"), "kept_rows")
        )
    return reduce(DataFrame.unionByName, reports)


def erase_user_data(spark: SparkSession, folder: str, users: Sequence[str] = ("mirelo", "Tavi")) -> DataFrame:
    """What was erased of ``users`` in each table; the new tables lie in the work folder."""
    return erase(spark, folder, run_dir(spark, "erase_user_data"), users)
