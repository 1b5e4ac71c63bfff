"""Hand-worked cases for order lines, snapshots, folding, thresholds and alerts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import order_day, round2, scrub
from tallyspark.operators import orders as O
from tallyspark.operators import reports as R
from tallyspark.operators import uploads as U

UPLOAD_SCHEMA = (
    "upload_id long, batch_id string, platform string, shop_name string, measured_at timestamp_ntz, "
    "received_at timestamp_ntz, file_name string, file_format string, header array<string>"
)
ROWS_SCHEMA = "upload_id long, row_no int, cells array<string>"
SHOPS_SCHEMA = "shop_id long, platform string, platform_name string, shop_name string, opened_on date"

T0 = dt.datetime(2026, 3, 10, 9, 0)
DOUYIN_HEADER = ["主订单编号", "订单提交时间", "支付完成时间", "发货时间", "售后状态", "订单状态", "商家编码", "选购商品"]


def _uploads(spark, rows):
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def _shops(spark):
    return spark.createDataFrame(
        [(1, "douyin", "抖音小店", "MIMO", dt.date(2024, 1, 1)), (2, "douyin", "抖音小店", "other", dt.date(2024, 1, 1))],
        SHOPS_SCHEMA,
    )


def _one_upload(spark, lines, shop="other", header=DOUYIN_HEADER, platform="douyin"):
    uploads = _uploads(spark, [(1, "b1", platform, shop, T0, T0, "f.csv", "csv", header)])
    rows = spark.createDataFrame([(1, i + 1, cells) for i, cells in enumerate(lines)], ROWS_SCHEMA)
    return uploads, rows


def test_line_classes_and_metrics(spark):
    t = "2026-03-09 10:00:00"
    lines = [
        ["o1", t, t, t, "无", "已完成", "6050", ""],
        ["o1", t, t, t, "无", "已完成", "6050", ""],
        ["o2", t, t, t, "无售后或售后取消", "已发货，待收货", "6050", ""],
        ["o3", t, t, "-", "", "待发货", "6050", ""],
        ["o4", t, t, "", "退款成功", "交易关闭", "6050", ""],
        ["o5", t, t, t, "退款成功", "已完成", "6050", ""],
        ["o6", t, t, t, "退款关闭", "已完成", "6050", ""],
        ["o7", t, t, "NaN", "待买家退货", "待发货", "6050", ""],
        ["o8", t, "-", "-", "退款成功", "交易关闭", "6050", ""],
    ]
    uploads, rows = _one_upload(spark, lines)
    detail = O.conform_orders(uploads, rows, _shops(spark))
    m = O.daily_metrics(O.reportable_orders(detail)).collect()
    assert len(m) == 1
    r = m[0]
    assert (r.paid_count, r.pre_refund, r.shipped_vol, r.post_refund, r.completed, r.uncompleted) == (8, 1, 7, 2, 2, 2)
    assert (r.pre_refund_rate, r.post_refund_rate, r.refund_rate) == (0.125, 0.25, 0.375)
    assert r.stat_date == T0 and r.platform == "抖音小店" and r.order_date == dt.date(2026, 3, 9)

    latest = R.latest_snapshots(O.daily_metrics(O.reportable_orders(detail)))
    classified = O.reportable_orders(detail).withColumn("is_pre_refund", O.order_flags()["is_pre_refund"])
    card = R.daily_scorecard(latest, classified, dt.date(2026, 3, 9)).collect()[0]
    assert card.verdict == "不达标" and card.pending == 0
    assert card.abnormal_order_ids == ["o4"] and card.abnormal_count == 1


def test_unpaid_group_still_yields_a_row(spark):
    t = "2026-03-09 10:00:00"
    uploads, rows = _one_upload(spark, [["o1", t, "-", "-", "无", "交易关闭", "6301", ""]])
    r = O.daily_metrics(O.reportable_orders(O.conform_orders(uploads, rows, _shops(spark)))).collect()[0]
    assert r.paid_count == 0 and r.pre_refund_rate is None and r.refund_rate is None


@pytest.mark.parametrize(
    "code,name,shop,expect",
    [
        ("A-6301-6050", "", "other", "6301"),
        ("160509", "", "other", "6050"),
        ("6051", "X6301", "MIMO", "6050"),
        ("6051", "X6301", "other", "6301"),
        ("7777", "plain", "other", "未知"),
        ("", "包 6052款", "MIMO", "6050"),
    ],
)
def test_sku_attribution(spark, code, name, shop, expect):
    uploads, rows = _one_upload(spark, [["o1", "2026-03-19", "t", "t", "无", "已完成", code, name]], shop=shop)
    got = O.conform_orders(uploads, rows, _shops(spark)).select("sku_code").collect()[0][0]
    assert got == expect


@pytest.mark.parametrize(
    "text,expect",
    [
        ("2026/3/19 13:47", dt.date(2026, 3, 19)),
        ("2026-03-19 13:47:01", dt.date(2026, 3, 19)),
        ("20260319", dt.date(2026, 3, 19)),
        ("46100.577025", dt.date(2026, 3, 19)),
        ("46100", dt.date(2026, 3, 19)),
        ("", None),
        ("-", None),
        ("nan", None),
        ("2026-02-30", None),
        ("2026-02-30 10:00:00", None),
        ("10000", None),
        ("待定", None),
    ],
)
def test_order_day(spark, text, expect):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(order_day(F.col("t"))).collect()[0][0] == expect


def test_headers_are_cleaned_and_bound_by_name(spark):
    header = ['﻿"订单状态"', " 商家编码\t", "订单号", "订单成交时间", "支付时间", "承诺发货时间", "商品", "售后状态"]
    uploads = _uploads(spark, [(7, "b7", " pinduoduo ", "shop", T0, T0, "p.csv", "csv", header)])
    audit = U.validate_exports(uploads).collect()[0]
    assert audit.accepted and audit.headers[0] == "订单状态" and audit.headers[1] == "商家编码"
    roles = {r.role: (r.bound_pos, r.bound_header) for r in U.resolve_columns(uploads).collect()}
    assert roles["ship_time"] == (None, None)  # the promised ship time never binds
    assert roles["pay_time"] == (5, "支付完成时间")
    assert roles["product_name"] == (7, "选购商品")
    assert roles["order_id"] == (3, "订单号")


def test_unknown_platform_and_missing_columns(spark):
    uploads = _uploads(
        spark,
        [
            (1, "a", "Douyin", "s", T0, T0, "f", "csv", DOUYIN_HEADER),
            (2, "b", "douyin", "s", T0, T0, "f", "csv", ["订单号", "订单提交时间"]),
        ],
    )
    got = {r.upload_id: (r.accepted, r.reason, r.missing) for r in U.validate_exports(uploads).collect()}
    assert got[1] == (False, "unknown_platform", [])
    assert got[2] == (False, "missing_columns", ["主订单编号"])


def test_time_gate_and_replays(spark):
    uploads = _uploads(
        spark,
        [
            (1, "a", "douyin", "s", T0, T0, "f", "csv", DOUYIN_HEADER),
            (2, "a", "douyin", "s", T0, T0, "f", "csv", DOUYIN_HEADER),
            (3, "c", "douyin", "s", T0, T0, "f", "csv", DOUYIN_HEADER),
            (4, "d", "douyin", "s", T0, T0, "f", "csv", DOUYIN_HEADER),
        ],
    )
    line = ["o", "2026-03-01", "t", "t", "无", "已完成", "6050", ""]
    blank_time = ["o", " \t", "t", "t", "无", "已完成", "6050", ""]
    rows = spark.createDataFrame(
        [(1, 1, line), (2, 1, line), (3, 1, blank_time), (3, 2, ["o"])], ROWS_SCHEMA
    )
    audit = {r.upload_id: r.status for r in U.order_upload_audit(uploads, rows).collect()}
    assert audit == {1: "accepted", 2: "replay", 3: "empty_time_column", 4: "empty_time_column"}


def _report(spark, days):
    rows = [
        ("抖音小店", "s", "6050", d, "b", p, p, 0, 0, 0, u, 0.0, 0.0, 0.0, dt.datetime(2026, 3, 30) + dt.timedelta(hours=i))
        for i, (d, p, u) in enumerate(days)
    ]
    schema = (
        "platform string, shop_name string, sku_code string, order_date date, batch_id string, paid_count long, "
        "shipped_vol long, pre_refund long, post_refund long, completed long, uncompleted long, pre_pct double, "
        "post_pct double, total_pct double, update_time timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def test_weekly_folding(spark):
    d = dt.date
    days = [
        (d(2026, 3, 8), 100, 0),
        (d(2026, 3, 2), 100, 1),
        (d(2026, 3, 9), 100, 1),
        (d(2026, 3, 16), 0, 0),
        (d(2026, 3, 23), 50, 0),
        (d(2025, 12, 31), 10, 0),
        (d(2026, 1, 1), 10, 0),
    ]
    out = {r.period_start: r for r in R.converge_weeks(_report(spark, days)).collect()}
    wk = out[d(2026, 3, 2)]
    assert wk.is_converged and wk.period_label == "2026-03-02 至 2026-03-08" and wk.paid_count == 200
    assert wk.update_time == dt.datetime(2026, 3, 30, 0, 0)  # that of the last day, not the greatest
    assert not out[d(2026, 3, 9)].is_converged
    assert not out[d(2026, 3, 16)].is_converged
    assert out[d(2026, 3, 23)].is_converged and out[d(2026, 3, 23)].period_label == "2026-03-23"
    assert out[d(2025, 12, 31)].period_label == "2025-12-31 至 2026-01-01"
    assert len(out) == 5
    weeks = {r.week_start: r.settled for r in R.settled_weeks(_report(spark, days)).collect()}
    assert weeks[d(2026, 3, 2)] and not weeks[d(2026, 3, 9)] and not weeks[d(2026, 3, 16)]


def test_folding_preserves_totals(spark):
    d = dt.date
    days = [(d(2026, 3, 1) + dt.timedelta(days=i), 10 + i, i % 3) for i in range(40)]
    report = _report(spark, days)
    folded = R.converge_weeks(report)

    def total(df):
        return df.agg(F.sum("paid_count"), F.sum("uncompleted")).collect()[0]

    assert total(folded) == total(report)


@pytest.mark.parametrize(
    "num,den,expect",
    [(10, 100, 10.0), (2501, 25000, 10.0), (1001, 10000, 10.01), (1, 32, 3.12), (1, 4000, 0.03)],
)
def test_round2_matches_exact_half_even(spark, num, den, expect):
    df = spark.createDataFrame([(num / den,)], "r double")
    assert df.select(round2(F.col("r") * 100)).collect()[0][0] == expect
    assert round(num / den * 100, 2) == expect


@pytest.mark.parametrize(
    "shop,sku,total,alert",
    [
        ("other", "6050", 45.0, False),
        ("other", "6050", 45.01, True),
        ("MIMO", "6050", 60.0, False),
        ("MIMO", "6050", 60.01, True),
        ("other", "6301", 99.0, False),
    ],
)
def test_refund_alerts(spark, shop, sku, total, alert):
    df = spark.createDataFrame(
        [("抖音小店", shop, sku, dt.date(2026, 3, 1), total)],
        "platform string, shop_name string, sku_code string, period_start date, total_pct double",
    )
    assert R.refund_alerts(df).collect()[0].is_alert is alert


def test_scrub_laws(spark):
    # Made-up cells with tabs, line breaks, ideographic and no-break spaces.
    cells = ["\t a b \u3000", None, "x\r\ny", "\xa0z ", ""]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    once = [r[0] for r in df.select(scrub(F.col("c"))).collect()]
    assert once == ["a b", "", "xy", "z", ""]
    twice = [r[0] for r in df.select(scrub(scrub(F.col("c")))).collect()]
    assert twice == once
