"""What the text operators share: reading tables, settling intermediate results, running totals."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import run_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only the tasks it was running, and a result that several
    steps read is computed once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def constant(df: DataFrame) -> Iterator[Column]:
    """The value of a table of one row and one column, as a constant for expressions built inside the block.

    Unlike a scalar subquery it may stand inside a higher-order function, and it
    reaches each task once instead of being copied into every row. It passes
    through the driver, so its size must have a bound.
    """
    spark, name = df.sparkSession, f"constant_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} {df.schema[0].dataType.simpleString()}")
    try:
        spark.sql(f"SET VARIABLE {name} = (SELECT * FROM {{df}})", df=df)
        yield F.expr(name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_total(
    df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group, as ``name``.

    Rows are ordered by ``chunk`` and then by ``order``. Each chunk is summed
    by itself and the totals of earlier chunks are added, so a group that holds
    most of the rows is still spread over many tasks. ``group`` columns must
    not be null.
    """
    inside = Window.partitionBy(*group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        df.groupBy(*group, chunk)
        .agg(F.sum(value).alias("_total"))
        .select(*group, chunk, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carried"))
    )
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(carried, [*group, chunk])
        .withColumn(name, F.col("_inside") + F.col("_carried"))
        .drop("_inside", "_carried")
    )
