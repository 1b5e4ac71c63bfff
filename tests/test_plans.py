"""Plan checks: the report jobs stay on built-in expressions, with no pairwise joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyspark import queries as q

PURE = [
    "daily_metrics",
    "global_refund_report",
    "report_history",
    "daily_scorecard",
    "abnormal_orders",
    "latest_order_state",
    "order_batch_list",
    "material_diff_previous",
    "material_timeline",
    "rank_materials",
    "dedupe_videos",
    "video_tags",
    "videos_with_tags",
    "video_catalogue",
    "sync_outbox",
    "sync_summary",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_no_python_and_no_pairwise_join(spark, data_root, name):
    plan = _plan(getattr(q, name)(spark, str(data_root / "sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_scan_prunes_columns(spark, data_root):
    plan = _plan(q.sync_summary(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<request_id:bigint,ukey:string,ok:boolean>" in plan
