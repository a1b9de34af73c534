"""Physical plans: pruning, pushdown, map-side combining and no Python in the hot path."""

from __future__ import annotations

import pytest

from feedlake.plans import markets, messaging, records, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [records.curate_frame, records.keep_latest_by_business_key, messaging.decode_records, markets.line_movement,
     markets.market_overround, reports.latency_report, reports.revision_stats],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_latest_combines_before_the_shuffle(spark, sf001):
    plan = _plan(records.keep_latest_by_uid(spark, sf001))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(event_uid")


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(records.normalize_updates(spark, sf001))
    scan = plan[plan.index("FileScan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].split("\n")[0]
    for dropped in ("landed_at", "hour"):
        assert dropped not in read_schema
    lat = _plan(messaging.route_topics(spark, sf001))
    read_schema = lat[lat.index("ReadSchema"):].split("\n")[0]
    assert "value" not in read_schema and "headers" not in read_schema


def test_window_filter_reaches_the_scan(spark, sf001):
    plan = _plan(records.clamp_window(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_uid)" in plan
