"""Parameters of the ready-to-run jobs, their order of rows, and the tables that they leave, on the sample with odd rows."""

from __future__ import annotations

import pytest

from tallyspark import __main__ as cli
from tallyspark import queries as q


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "odd")


def test_day_shop_and_batches_can_be_chosen(spark, source):
    report = q.global_refund_report(spark, source).collect()
    assert [r[:4] for r in report] == sorted(r[:4] for r in report)
    shop = report[0].shop_name
    assert q.global_refund_report(spark, source, shop=shop).collect() == [r for r in report if r.shop_name == shop]
    snapshots = q.latest_snapshots(spark, source).collect()
    day, batch = str(snapshots[0].order_date), snapshots[0].batch_id
    card = q.daily_scorecard(spark, source, day=day).collect()
    assert len(card) == sum(str(r.order_date) == day for r in snapshots) and [r[:3] for r in card] == sorted(r[:3] for r in card)
    assert batch not in {r.batch_id for r in q.rollback_preview(spark, source, batches=batch).collect()}


def test_abnormal_orders_of_all_uploads_include_those_of_the_newest(spark, source):
    data = q.OrderData(spark, source)
    newest = set(q.R.abnormal_orders(data.latest, data.classified).collect())
    every = set(q.R.abnormal_orders(data.latest, data.classified, scope="all").collect())
    failing = {r[:4] for r in newest}
    assert newest and newest <= every and {r[:4] for r in every} == failing
    lines = data.classified.where("is_pre_refund and order_id not in ('', '-')").collect()
    assert len(every) == sum((r.platform, r.shop_name, r.sku_code, r.order_date) in failing for r in lines)


def test_material_jobs_take_batches_and_keywords(spark, source):
    batches = [r.batch_id for r in q.material_batch_list(spark, source).collect()]
    assert q.resolve_batches(spark, source, target=batches[1]).first()[:] == (batches[1], batches[2] if len(batches) > 2 else None)
    chosen = q.material_diff(spark, source, target=batches[0], baseline=batches[-1]).collect()
    same = q.material_diff(spark, source, target=batches[0], baseline=batches[0]).collect()
    assert {r.material_id for r in chosen} == {r.material_id for r in same}
    name = chosen[0].material_name
    assert {r.material_name for r in q.search_materials(spark, source, keywords=name.upper()).collect()} >= {name}


def test_recent_videos_are_the_top_of_the_library(spark, source):
    library = q.dedupe_videos(spark, source).collect()
    best = sorted(library, key=lambda r: (r.publish_time.encode(), r.play_count, r.first_arrival_seq), reverse=True)[:200]
    got = q.recent_videos(spark, source).collect()
    assert [(r.rank, r.ukey) for r in got] == [(n, r.ukey) for n, r in enumerate(best, 1)]


def test_harmonized_headers_and_shop_rules(spark, source):
    renamed = {r.header: r.canonical for r in q.harmonize_headers(spark, source).collect() if r.header != r.canonical}
    assert renamed.items() <= {"商品售后": "售后状态", "支付时间": "支付完成时间", "商品名称": "选购商品", "订单发货时间": "发货时间", "商品": "选购商品", "商家编码-商品维度": "商家编码"}.items() and renamed
    shops = {(r.platform, r.shop_name): (r.platform_name, r.shop_id) for r in q.Inputs(spark, source).shop_directory.collect()}
    rules = q.attach_shop_rules(spark, source).collect()
    usable = {}
    for r in q.order_upload_audit(spark, source).where("status in ('accepted', 'replay')").collect():
        usable[r.batch_id] = min(usable.get(r.batch_id, r.upload_id), r.upload_id)
    assert {r.batch_id: r.upload_id for r in rules} == usable and len(rules) == len(usable)
    for r in rules:
        assert r.shop_id == shops.get((r.platform, r.shop_name), (None, None))[1]
        assert r.alias_rule == ((r.platform, r.shop_name) == ("douyin", "MIMO"))


def test_rejected_bodies_and_uploads_are_stored(spark, source):
    verdicts = q.read_video_payloads(spark, source)
    rejects = spark.read.parquet(f"{q.job_warehouse(spark, source, 'video-verdicts')}/video_rejects")
    assert rejects.count() == verdicts.where("not accepted").count() > 0 and rejects.where("body is null or reason is null").count() == 0
    audit = q.validate_exports(spark, source)
    quarantine = spark.read.parquet(f"{q.job_warehouse(spark, source, 'audits')}/export_quarantine")
    assert {r.upload_id for r in quarantine.collect()} == {r.upload_id for r in audit.where("not accepted").collect()}


def test_numbers_keep_their_text(spark):
    body = """{"raw_data": ["5, 12, x", 1.50, 1e3, 'it"s 7,', "u"], "n": 3}"""
    rows = spark.createDataFrame([(1, body), (2, '{"raw_data": [01, 2, 3, 4, 5]}')], "arrival_seq long, body string").selectExpr("*", "timestamp_ntz'2026-01-01' received_at")
    got = {r.arrival_seq: (r["items"], r.reason) for r in q.V.read_video_payloads(rows).collect()}
    assert got == {1: (["5, 12, x", "1.50", "1e3", 'it"s 7,', "u"], None), 2: (None, "bad_json")}


def test_command_line_rejects_unknown_parameters(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_scorecard", "/none", "--set", "dya=2026-01-01"])
    assert "no parameter dya" in capsys.readouterr().err and "search_materials" in cli.available_jobs()
