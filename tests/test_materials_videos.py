"""Hand-worked cases for creative diffs and pushed video records."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import materials as M
from tallyspark.operators import sync as S
from tallyspark.operators import videos as V

RAW_SCHEMA = (
    "batch_id string, upload_time timestamp_ntz, original_filename string, row_no int, material_id string, "
    "material_name string, material_eval string, material_duration string, material_create_time string, "
    "material_source string, tags string, total_cost string, basic_cost string, additional_cost string, "
    "additional_roi string, total_roi string"
)


def _raw(spark, entries):
    rows = []
    for i, (batch, day, mid, cost) in enumerate(entries):
        rows.append(
            (batch, dt.datetime(2026, 3, day), f"{batch}.csv", i + 1, mid, f"name {mid}", None, None, None, None, None,
             cost, "0", "0", "0", "0")
        )
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_diff_against_chosen_and_previous_batch(spark):
    raw = _raw(
        spark,
        [
            ("m1", 1, "a", "10"), ("m1", 1, "b", "5"), ("m1", 1, "d", "7"),
            ("m2", 2, "a", "15"), ("m2", 2, "d", "8"),
            ("m3", 3, "a", "12"), ("m3", 3, "b", "9"), ("m3", 3, "c", "4"),
        ],
    )
    mats = M.conform_materials(raw)
    latest, prev = M.resolve_batches(mats).first()
    when = dt.datetime(2026, 3, 3)
    assert (latest, prev) == ("m3", "m2")
    j1 = {r.material_id: r.diff_total_cost for r in M.material_diff(mats, "m3", "m2").collect()}
    assert j1 == {"a": -3.0, "b": 0.0, "c": 0.0}
    j2 = {r.material_id: (r.diff_total_cost, r.baseline_batch_id) for r in M.material_diff_previous(mats, latest, when).collect()}
    assert j2 == {"a": (-3.0, "m2"), "b": (4.0, "m1"), "c": (0.0, None)}
    assert M.resolve_batches(mats, "nope").collect() == []
    assert M.resolve_batches(mats, "m1").first().prev_batch is None


def test_self_diff_is_zero_and_repeats_fan_out(spark):
    raw = _raw(spark, [("m1", 1, "a", "1"), ("m1", 1, "b", "2"), ("m2", 2, "a", "3"), ("m2", 2, "a", "4")])
    mats = M.conform_materials(raw)
    assert {r.diff_total_cost for r in M.material_diff(mats, "m1", "m1").collect()} == {0.0}
    assert M.material_diff(mats, "m2", "m1").count() == 2
    # The previous-observation diff keeps one row per batch and creative: the greatest measures.
    rows = M.material_diff_previous(mats, "m2", dt.datetime(2026, 3, 2)).collect()
    assert [(r.material_id, r.current_total_cost, r.diff_total_cost) for r in rows] == [("a", 4.0, 3.0)]


@pytest.mark.parametrize("text,value", [("1,234.50", 1234.5), ("", 0.0), ("-", 0.0), ("12%", 0.0), (None, 0.0), (" 7 ", 7.0), ("-2.5", -2.5)])
def test_lenient_amounts(spark, text, value):
    raw = spark.createDataFrame(
        [("m", dt.datetime(2026, 3, 1), "f", 1, "x", "n", None, None, None, None, None, text, text, text, text, text)],
        RAW_SCHEMA,
    )
    row = M.conform_materials(raw).collect()[0]
    assert row.total_cost == value and row.material_eval == ""


def test_search_terms_are_literal_and_case_blind(spark):
    df = spark.createDataFrame(
        [("1", "Spring_Sale 100%"), ("2", "summer"), ("3", "AUTUMN")], "material_id string, material_name string"
    )

    def hit(keywords):
        return sorted(r.material_id for r in M.search_materials(df, keywords).collect())

    assert hit("sale_") == []
    assert hit(" 100% , autumn") == ["1", "3"]
    assert hit("") == ["1", "2", "3"]
    assert hit("SUMMER\n2") == ["2"]


def _payloads(spark, bodies):
    rows = [(i + 1, dt.datetime(2026, 1, 1, 0, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "arrival_seq long, received_at timestamp_ntz, body string")


def _body(*items):
    return json.dumps({"raw_data": list(items)}, ensure_ascii=False)


def test_video_records(spark):
    link = "https://v.clip.example/Ab_1/"
    bodies = [
        _body("春装上新 #穿搭 #ootd #穿搭", "1.5万", "12\n3", link, "发布时间：2026-03-01 10:00"),
        _body("t2", "1.13万", "新品、热卖 夏季", "https://v.clip.example/Ab-1/", "发布时间：2026-03-02 10:00"),
        _body("t3", "12.9", "1.2万\n3", "", "发布时间：2026-03-03 10:00"),
        _body("t4", "1.2亿", "", "https://v.clip.example/NoSlash", "x"),
        _body("again #x", "1,234", "5", link, "发布时间：2026-03-04 10:00"),
        "{'raw_data': ['t6', 'n/a', '', '', 'p']}",
        '{"raw_data": ["a", "b", "c", "d"]}',
        "{'raw_data': ['a', None, 'c', 'd', 'e']}",
        '{"other": [1, 2, 3, 4, 5]}',
        '{"raw_data": ["a", "b"',
    ]
    parsed = V.read_video_payloads(_payloads(spark, bodies))
    reasons = {r.arrival_seq: r.reason for r in parsed.collect()}
    assert reasons[7] == "too_few_items" and reasons[8] == "bad_json"
    assert reasons[9] == "no_raw_data" and reasons[10] == "bad_json"
    keyed = V.key_videos(parsed.where("accepted"))
    conformed = {r.arrival_seq: r for r in V.conform_videos(keyed).collect()}
    first = conformed[1]
    assert first.ukey == "Ab_1" and first.title == "春装上新" and first.play_count == 15000
    assert first.video_source == "主页视频" and (first.digg_count, first.comment_count, first.share_count, first.collect_count) == (12, 3, 0, 0)
    assert first.publish_time == "2026-03-01 10:00"
    second = conformed[2]
    assert second.play_count == 11300 and second.video_source == "本地视频" and second.digg_count is None
    assert second.ukey == hashlib.md5("https://v.clip.example/Ab-1/".encode()).hexdigest()
    third = conformed[3]
    assert third.play_count == 12 and third.video_source == "本地视频"
    joined = "t312.91.2万\n3发布时间：2026-03-03 10:00"
    assert third.ukey == hashlib.md5(joined.encode()).hexdigest()
    assert conformed[4].play_count == 0 and conformed[4].ukey == hashlib.md5(b"https://v.clip.example/NoSlash").hexdigest()
    assert conformed[6].play_count == 0 and conformed[6].video_source == "本地视频"

    tags = V.video_tags(keyed)
    topics = [r.attr_value for r in tags.where("arrival_seq = 1 AND attr_type = 'TOPIC'").orderBy("pos").collect()]
    assert topics == ["穿搭", "ootd", "穿搭"]
    biz = [r.attr_value for r in tags.where("arrival_seq = 2 AND attr_type = 'BIZ'").orderBy("pos").collect()]
    assert biz == ["新品", "热卖", "夏季"]
    assert [r.attr_value for r in tags.where("arrival_seq = 3 AND attr_type = 'BIZ'").orderBy("pos").collect()] == ["1.2万", "3"]
    assert tags.where("arrival_seq = 1 AND attr_type = 'BIZ'").count() == 0

    library = V.dedupe_videos(V.conform_videos(keyed))
    ab = library.where(F.col("ukey") == "Ab_1").collect()[0]
    assert ab.first_arrival_seq == 1 and ab.play_count == 15000
    nested = {r.ukey: (r.topics, r.biz_tags) for r in V.videos_with_tags(library, tags).collect()}
    assert nested["Ab_1"] == (["穿搭", "ootd", "穿搭"], [])


def test_delivery_bookkeeping(spark):
    library = spark.createDataFrame([("k1", "主页视频", 1, 2, None, None), ("k2", "本地视频", None, None, None, None)],
                                    "ukey string, video_source string, digg_count long, comment_count long, share_count long, collect_count long")
    t = dt.datetime(2026, 1, 1)
    requests = spark.createDataFrame(
        [(1, t, ["k1", "k1", "zz"]), (2, t + dt.timedelta(days=1), ["k1", "k2"]), (3, t, [])],
        "request_id long, requested_at timestamp_ntz, video_keys array<string>",
    )
    receipts = spark.createDataFrame(
        [(1, 1, "k1", t, True, None), (2, 1, "k1", t, True, None), (3, 2, "k2", t, False, "boom"), (4, 2, "k2", t, False, "boom")],
        "receipt_id long, request_id long, ukey string, attempted_at timestamp_ntz, ok boolean, error string",
    )
    outbox = {(r.request_id, r.ukey): r.status for r in S.sync_outbox(requests, receipts, library).collect()}
    assert outbox == {(1, "k1"): "send", (1, "zz"): "unknown", (2, "k1"): "already_synced", (2, "k2"): "send"}
    summary = {r.request_id: (r.requested, r.success_count, r.fail_count) for r in S.sync_summary(requests, receipts).collect()}
    assert summary == {1: (2, 1, 1), 2: (2, 0, 2)}
    labels = {r.ukey: (r.engagement, r.sync_label) for r in V.label_videos(library, receipts).collect()}
    assert labels == {"k1": ("1 / 2 / 0 / 0", "已同步"), "k2": ("-", "未同步")}
