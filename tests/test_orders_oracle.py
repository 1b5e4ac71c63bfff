"""The order pipeline in Spark against its SQL restatement, on the sample tables."""

from __future__ import annotations

import pytest

from tallyspark import queries as q
from tallyspark.operators import orders_sql as sql

from .helpers import assert_same_rows, duck

CASES = [
    ("validate_exports", sql.VALIDATE_EXPORTS_SQL),
    ("check_time_column", sql.CHECK_TIME_COLUMN_SQL),
    ("conform_orders", sql.CONFORM_ORDERS_SQL),
    ("daily_metrics", sql.DAILY_METRICS_SQL),
    ("latest_snapshots", sql.LATEST_SNAPSHOTS_SQL),
    ("snapshot_report", sql.SNAPSHOT_REPORT_SQL),
    ("global_refund_report", sql.GLOBAL_REFUND_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, statement):
    source = str(data_root / folder)
    con = duck(source)
    assert_same_rows(getattr(q, name)(spark, source), con, statement)
