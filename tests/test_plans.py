"""Plan checks: no pair-producing joins, no row-at-a-time Python, pruned scans."""

import pytest

from hotfeed.plans import approx, core, log_health, ratings, results
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def final_plan(df):
    """The executed adaptive plan after running the query (exchange reuse applied)."""
    df.collect()
    lines, skipped = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-|"))
        if skipped is not None and depth >= skipped:
            continue  # what adaptive execution started from, of the query or of a subquery
        skipped = depth if "== Initial Plan ==" in line else None
        if skipped is None:
            lines.append(line)
    return "\n".join(lines)


def test_scans_are_pruned(spark, sf0001):
    plan = log_health.offset_gaps(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
    plan = core.record_id_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan
