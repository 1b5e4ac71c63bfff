"""Properties over generated rows: scrubbing, counting laws, folding totals, self diffs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions import scrub
from tallyspark.operators import materials as M
from tallyspark.operators import orders as O
from tallyspark.operators import reports as R

from .test_order_rules import _one_upload, _shops

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cell_text = st.text(alphabet=st.sampled_from(list("ab 1-\t\r\n\u3000\xa0退款无")), max_size=8)


@SETTINGS
@given(st.lists(st.one_of(st.none(), cell_text), min_size=1, max_size=20))
def test_scrub_is_idempotent_and_never_null(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    once = [r[0] for r in df.select(scrub(F.col("c"))).collect()]
    twice = [r[0] for r in df.select(scrub(scrub(F.col("c")))).collect()]
    assert once == twice
    assert all(v is not None and v == v.strip() and "\t" not in v and "\n" not in v for v in once)


line = st.tuples(
    st.sampled_from(["t", "-", "", "nan", None]),
    st.sampled_from(["t", "-", "", "NaN"]),
    st.sampled_from(["无", "", "-", "退款成功", "退款关闭", "待收退货", "售后关闭"]),
    st.sampled_from(["已完成", "待发货", "已发货，待收货", "交易关闭"]),
    st.sampled_from(["6050", "6301", "x"]),
    st.integers(min_value=1, max_value=20),
)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25))
def test_counting_laws(spark, lines):
    cells = [
        [f"o{i}", f"2026-03-{day:02d} 10:00:00", pay, ship, refund, status, code, ""]
        for i, (pay, ship, refund, status, code, day) in enumerate(lines)
    ]
    uploads, rows = _one_upload(spark, cells)
    detail = O.conform_orders(uploads, rows, _shops(spark))
    snaps = O.daily_metrics(O.reportable_orders(detail))
    for r in snaps.collect():
        assert r.shipped_vol + r.pre_refund == r.paid_count
        assert r.pre_refund + r.post_refund <= r.paid_count
    report = R.snapshot_report(R.latest_snapshots(snaps))
    folded = R.converge_weeks(report)
    cols = ["paid_count", "shipped_vol", "pre_refund", "post_refund", "completed", "uncompleted"]

    def totals(df):
        return df.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in cols]).collect()[0]

    assert totals(folded) == totals(report)
    assert folded.repartition(3).groupBy("sku_code").count().count() == report.groupBy("sku_code").count().count()


amount = st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), amount), min_size=1, max_size=10, unique_by=lambda t: t[0]))
def test_self_diff_is_zero(spark, creatives):
    schema = (
        "batch_id string, upload_time timestamp_ntz, original_filename string, row_no int, material_id string, "
        "material_name string, material_eval string, material_duration string, material_create_time string, "
        "material_source string, tags string, total_cost string, basic_cost string, additional_cost string, "
        "additional_roi string, total_roi string"
    )
    rows = [
        ("m1", dt.datetime(2026, 3, 1), "f", i, mid, "n", None, None, None, None, None, str(v), str(v), "0", "1.5", "-")
        for i, (mid, v) in enumerate(creatives)
    ]
    mats = M.conform_materials(spark.createDataFrame(rows, schema))
    diffs = M.material_diff(mats, "m1", "m1").collect()
    assert len(diffs) == len(creatives)
    assert all(getattr(r, f"diff_{m}") == 0.0 for r in diffs for m in ["total_cost", "basic_cost", "total_roi"])
