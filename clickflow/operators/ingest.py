"""Parsing raw ``user, url, millis`` click lines.

A line is split on every comma (no quoting). It is valid when it has at
least three fields and the third, with characters U+0000..U+0020 trimmed
from both ends, is an optional sign and ASCII digits that fit a signed
64-bit integer. User and URL are the first two fields, trimmed the same way
(they may be empty); later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import strict_long, trim_control

VALID = "_valid"


def parsed_fields(value: Column) -> tuple[Column, Column, Column]:
    """(user, url, ts_ms) expressions; ts_ms is null when the line is invalid."""
    fields = F.split(value, ",", -1)
    enough = F.size(fields) >= 3
    user = F.when(enough, trim_control(F.get(fields, 0)))
    url = F.when(enough, trim_control(F.get(fields, 1)))
    ts = F.when(enough, strict_long(trim_control(F.get(fields, 2))))
    return user, url, ts


def parse_clicks(df: DataFrame, value: str = "value", on_error: str = "reject") -> DataFrame:
    """Add ``user_name``, ``url``, ``ts_ms`` and a ``_valid`` flag to each line.

    ``on_error='reject'`` keeps invalid lines flagged, for a quarantine
    output; ``on_error='fail'`` stops the job at the first invalid line.
    """
    user, url, ts = parsed_fields(F.col(value))
    valid = ts.isNotNull()
    if on_error == "fail":
        ts = F.when(valid, ts).otherwise(
            F.raise_error(F.concat(F.lit("unparsable click line: "), F.coalesce(F.col(value), F.lit("null"))))
        )
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    return df.select(
        "*",
        user.alias("user_name"),
        url.alias("url"),
        ts.alias("ts_ms"),
        valid.alias(VALID),
    )


def valid_clicks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col(VALID)).drop(VALID)


def rejected_lines(parsed: DataFrame, id_col: str = "line_id", value: str = "value") -> DataFrame:
    return parsed.where(~F.col(VALID)).select(id_col, value)
