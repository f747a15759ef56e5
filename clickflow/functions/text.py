"""Text expressions: tokenizing, strict field parsing and click rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional sign: the only form a click's time may take.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# Characters U+0000 to U+0020 at either end of a field, as a Java-style trim removes them.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(line: Column | str) -> Column:
    """Split a line on single U+0020 spaces, as a Java ``split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    line gives one empty token and a line of only spaces none. Tabs, U+3000
    and punctuation stay inside tokens.
    """
    line = _col(line)
    kept = F.rtrim(line)
    return F.when(line == F.lit(""), F.array(F.lit(""))).when(
        kept == F.lit(""), F.array().cast("array<string>")
    ).otherwise(F.split(kept, " ", -1))


def trim_control(s: Column | str) -> Column:
    """Remove characters U+0000..U+0020 at both ends; inner ones and U+00A0 stay."""
    return F.regexp_replace(_col(s), EDGE_CONTROL, "")


def strict_long(s: Column | str) -> Column:
    """A long from text that is exactly an optional sign and ASCII digits.

    Fractions, exponents, words, empty text and values beyond the signed
    64-bit range give null.
    """
    s = _col(s)
    return F.when(s.rlike(SIGNED_DIGITS), s.try_cast("bigint"))


def java_str(c: Column | str) -> Column:
    """Text of a value as Java string concatenation writes it: null is 'null'."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def render_click(
    user: Column | str = "user_name",
    url: Column | str = "url",
    ts_ms: Column | str = "ts_ms",
) -> Column:
    """``Event{user='U', url='L', timestamp=N}``, with nothing escaped or trimmed."""
    return F.concat(
        F.lit("Event{user='"),
        java_str(user),
        F.lit("', url='"),
        java_str(url),
        F.lit("', timestamp="),
        java_str(ts_ms),
        F.lit("}"),
    )
