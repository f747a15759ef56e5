"""Erasing users: the report against SQL, the tables row by row, and a second run that finds nothing."""

from __future__ import annotations

import uuid

from clickflow.plans import erasure
from clickflow.sources.tables import read_table
from tests.compare import assert_same, duck, duck_rows, spark_rows


def test_report_equals_sql(spark, table_dir):
    assert_same(spark_rows(erasure.erase_user_data(spark, table_dir)), duck_rows(duck(table_dir), erasure.ERASED_ROWS_SQL))


def test_other_rows_stay_as_they_are(spark, small_dir):
    out = f"{spark.conf.get('spark.checkpoint.dir')}/erased-{uuid.uuid4().hex}"
    users = ["mirelo", "mirelo", "nobody at all"]
    report = erasure.erase(spark, small_dir, out, users).collect()
    assert len(report) == 6 and sum(row.erased_rows > 0 for row in report) == 3
    for table in erasure.TABLES:
        before, after = read_table(spark, small_dir, table), read_table(spark, out, table)
        gone = before.exceptAll(after)
        assert after.exceptAll(before).count() == 0
        assert gone.where(erasure.owner(table) != "mirelo").count() == 0
        assert after.where(erasure.owner(table) == "mirelo").count() == 0
    assert {row.erased_rows for row in erasure.erase(spark, out, f"{out}-again", users).collect()} == {0}
