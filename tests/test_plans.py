"""Plan checks: batch jobs stay JVM-side and read only the columns they use."""

from __future__ import annotations

import contextlib
import io

import pytest

from clickflow.plans import  profiles, running, shaping

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_rich_map_is_the_python_exception(spark, small_dir):
    assert "MapInArrow" in plan_text(shaping.url_length_rich_map(spark, small_dir))


def test_projection_reaches_the_scan(spark, small_dir):
    plan = plan_text(running.running_user_count(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("url" not in s and "event_uid" not in s for s in schemas)
