"""History, labels, layout, movement, half-month folds, ranks and timelines on built rows,
checked by hand or against a brute-force pandas version."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tallyspark import queries as q
from tallyspark.operators import materials as M
from tallyspark.operators import reports as R
from tallyspark.operators.ranking import global_row_number

SNAP_SCHEMA = (
    "batch_id string, stat_date timestamp_ntz, platform string, shop_name string, sku_code string, "
    "order_date date, paid_count long, pre_refund long, shipped_vol long, post_refund long, completed long, "
    "uncompleted long, pre_refund_rate double, post_refund_rate double, refund_rate double"
)


def _snap(batch, hour, day, paid, pre, post, unc, platform="抖音小店", shop="s", sku="6050"):
    rate = (lambda n: n / paid) if paid else (lambda n: None)
    total = rate(pre) + rate(post) if paid else None
    return (batch, dt.datetime(2026, 3, 20, hour, 5), platform, shop, sku, day, paid, pre, paid - pre, post,
            paid - pre - post - unc, unc, rate(pre), rate(post), total)


def _snapshots(spark):
    d = dt.date
    rows = [
        # A settled week (2026-03-02 .. 03-08): one snapshot per day.
        _snap("b1", 9, d(2026, 3, 2), 100, 1, 1, 0),
        _snap("b1", 9, d(2026, 3, 3), 100, 2, 0, 0),
        # An open day measured twice, then a third time by a later batch.
        _snap("b1", 9, d(2026, 3, 10), 100, 10, 5, 50),
        _snap("b2", 14, d(2026, 3, 10), 100, 12, 50, 20),
        _snap("b3", 15, d(2026, 3, 10), 80, 9, 40, 10),
    ]
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def test_history_labels_and_layout(spark):
    snaps = _snapshots(spark)
    report = R.global_refund_report(R.snapshot_report(R.latest_snapshots(snaps)))
    history = R.report_history(report, R.snapshot_report(snaps))
    rows = {(r.period_start, r.snapshot_seq): r for r in history.collect()}
    assert set(rows) == {(dt.date(2026, 3, 2), 1), (dt.date(2026, 3, 10), 1), (dt.date(2026, 3, 10), 2), (dt.date(2026, 3, 10), 3)}
    folded = rows[(dt.date(2026, 3, 2), 1)]
    assert folded.is_converged and folded.batch_id is None and folded.paid_count == 200
    assert [rows[(dt.date(2026, 3, 10), i)].batch_id for i in (1, 2, 3)] == ["b1", "b2", "b3"]
    assert rows[(dt.date(2026, 3, 10), 2)].total_pct == 62.0

    labels = {(r.period_start, r.snapshot_seq): (r.date_label, r.time_label) for r in R.label_report(history).collect()}
    assert labels[(dt.date(2026, 3, 2), 1)] == ("3/2-3/3", "3/20")
    assert labels[(dt.date(2026, 3, 10), 2)] == ("3/10", "3/20 14:05")

    layout = {(r.period_start, r.snapshot_seq): r for r in R.report_layout(history).collect()}
    open_day = layout[(dt.date(2026, 3, 10), 3)]
    assert (open_day.group_no, open_day.row_no, open_day.group_size, open_day.section_rows) == (2, 3, 3, 6)

    flagged = {r.snapshot_seq: r.is_alert for r in R.flagged_refund_report(history).where("period_start = '2026-03-10'").collect()}
    assert flagged == {1: False, 2: True, 3: True}


def test_snapshot_movement(spark):
    moves = {r.batch_id: r for r in R.snapshot_movement(_snapshots(spark)).where("order_date = '2026-03-10'").collect()}
    assert moves["b1"].prev_batch_id is None and moves["b1"].d_paid is None
    assert moves["b3"].prev_batch_id == "b2" and moves["b3"].d_paid == -20 and moves["b3"].d_post_refund == -10
    assert abs(moves["b2"].d_refund_rate - (0.62 - 0.15)) < 1e-12


def test_half_month_fold(spark):
    d = dt.date
    rows = [
        _snap("p", 9, d(2026, 3, day), 10, 1, 0, 9, platform="拼多多") for day in (1, 7, 14, 15, 16)
    ] + [_snap("k", 9, d(2026, 3, 2), 10, 0, 0, 0)]
    report = R.snapshot_report(R.latest_snapshots(spark.createDataFrame(rows, SNAP_SCHEMA)))
    out = {(r.platform, r.period_start): r for r in R.fold_half_month(report).collect()}
    early = out[("拼多多", d(2026, 3, 1))]
    assert early.is_converged and early.period_label == "2026-03-01 至 2026-03-14" and early.paid_count == 30
    assert early.pre_pct == 10.0
    assert not out[("拼多多", d(2026, 3, 15))].is_converged and not out[("拼多多", d(2026, 3, 16))].is_converged
    assert out[("抖音小店", d(2026, 3, 2))].is_converged
    assert len(out) == 4


def test_global_row_number_matches_a_sort(spark):
    pdf = pd.DataFrame({"k": [i % 7 for i in range(300)], "t": [f"id{i:04d}" for i in range(300)]})
    df = spark.createDataFrame(pdf)
    ranked = global_row_number(df, [F.col("k").desc(), F.col("t").asc()], "rank", partitions=5).toPandas()
    expected = pdf.sort_values(["k", "t"], ascending=[False, True]).reset_index(drop=True)
    expected["rank"] = range(1, len(expected) + 1)
    merged = ranked.merge(expected, on=["k", "t"], suffixes=("", "_expected"))
    assert len(merged) == 300 and (merged["rank"] == merged["rank_expected"]).all()


def test_timeline_and_ranking(spark):
    schema = (
        "batch_id string, upload_time timestamp_ntz, original_filename string, row_no int, material_id string, "
        "material_name string, material_eval string, material_duration string, material_create_time string, "
        "material_source string, tags string, total_cost string, basic_cost string, additional_cost string, "
        "additional_roi string, total_roi string"
    )
    raw = [
        (b, dt.datetime(2026, 3, day), "f", i, m, m, None, None, c, None, None, cost, "0", "0", "0", "0")
        for i, (b, day, m, c, cost) in enumerate(
            [("m1", 1, "a", "2026-01-02", "5"), ("m2", 2, "a", "2026-01-02", "8"), ("m2", 2, "b", "2026-01-01", "8"),
             ("m3", 3, "a", "2026-01-02", "6"), ("m3", 3, "b", "2026-01-01", "9"), ("m3", 3, "c", None, "1")]
        )
    ]
    mats = M.conform_materials(spark.createDataFrame(raw, schema))
    tl = {(r.material_id, r.batch_id): r for r in M.material_timeline(mats).collect()}
    assert tl[("a", "m3")].obs_rank == 1 and tl[("a", "m1")].obs_rank == 3
    assert tl[("a", "m3")].prev_batch_id == "m2" and tl[("a", "m3")].prev_total_cost == 8.0
    assert tl[("a", "m1")].prev_batch_id is None
    assert {k for k in tl if k[0] == "a"} == {("a", "m1"), ("a", "m2"), ("a", "m3")}
    early = {(r.material_id, r.batch_id) for r in M.material_timeline(mats, dt.datetime(2026, 3, 2)).collect()}
    assert early == {("a", "m1"), ("a", "m2"), ("b", "m2")}

    diff = M.material_diff_previous(mats, "m3", dt.datetime(2026, 3, 3))
    by_cost = [r.material_id for r in M.rank_materials(diff).orderBy("rank").collect()]
    assert by_cost == ["b", "a", "c"]
    by_created = [r.material_id for r in M.rank_materials(diff, "material_create_time", descending=False).orderBy("rank").collect()]
    assert by_created == ["c", "b", "a"]
    trends = {r.material_id: (r.dir_total_cost, r.mag_total_cost) for r in M.material_trends(diff).collect()}
    assert trends == {"a": ("down", 2.0), "b": ("up", 1.0), "c": ("flat", 0.0)}


def test_sample_report_views_agree(spark, data_root):
    source = str(data_root / "sf0.01")
    history = q.report_history(spark, source)
    report = q.global_refund_report(spark, source)
    assert history.where("is_converged").count() == report.where("is_converged").count()
    open_days = report.where("NOT is_converged").count()
    assert history.where("NOT is_converged AND snapshot_seq = 1").count() == open_days
    layout = q.report_layout(spark, source)
    assert layout.count() == history.count()
