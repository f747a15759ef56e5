"""Session helpers: shipping the package to Python workers."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clickflow.session import ship_package


def test_shipped_package_imports_in_workers(spark):
    ship_package(spark)
    ship_package(spark)  # once per application

    @pandas_udf("string")
    def where_from(s):
        import clickflow

        return s.map(lambda _: clickflow.__name__)

    got = spark.range(3).select(where_from(F.col("id").cast("string")).alias("m")).distinct().collect()
    assert [r.m for r in got] == ["clickflow"]
