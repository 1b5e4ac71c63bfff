"""Storing jobs: replays, rollbacks, exports, history reads and stream restarts."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from tallyspark.operators import reports as R
from tallyspark.plans import materials_job as MJ
from tallyspark.plans import orders_job as OJ
from tallyspark.plans import videos_job as VJ
from tallyspark.plans.store import drop_partitions, write_partitions
from tallyspark.streaming.uploads_stream import start_upload_stream, stream_order_uploads
from tallyspark.streaming.videos_stream import stream_video_payloads

from .test_order_rules import DOUYIN_HEADER, ROWS_SCHEMA, UPLOAD_SCHEMA, _shops

T1 = dt.datetime(2026, 3, 10, 9, 0)
T2 = dt.datetime(2026, 3, 12, 9, 0)


def _line(order, day, refund="无", status="已完成", code="6050"):
    t = f"{day} 10:00:00"
    return [order, t, t, t, refund, status, code, ""]


def _tables(spark):
    uploads = spark.createDataFrame(
        [
            (1, "b1", "douyin", "other", T1, T1, "a.csv", "csv", DOUYIN_HEADER),
            (2, "b2", "douyin", "other", T2, T2, "b.csv", "csv", DOUYIN_HEADER),
            (3, "b1", "douyin", "other", T1, T2, "a.csv", "csv", DOUYIN_HEADER),
            (4, "b4", "Douyin", "other", T2, T2, "c.csv", "csv", DOUYIN_HEADER),
        ],
        UPLOAD_SCHEMA,
    )
    b1 = [_line("o1", "2026-03-09"), _line("o2", "2026-03-09", refund="退款成功"), _line("o3", "2026-03-08")]
    b2 = [_line("o1", "2026-03-09"), _line("o2", "2026-03-09")]
    rows = [(1, i + 1, c) for i, c in enumerate(b1)] + [(2, i + 1, c) for i, c in enumerate(b2)]
    rows += [(3, i + 1, c) for i, c in enumerate(b1)] + [(4, 1, b1[0])]
    return uploads, spark.createDataFrame(rows, ROWS_SCHEMA), _shops(spark)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_is_idempotent_and_rollback_restores(spark, scratch):
    uploads, rows, shops = _tables(spark)
    first = _sorted(OJ.ingest_order_uploads(spark, uploads, rows, shops, scratch))
    again = _sorted(OJ.ingest_order_uploads(spark, uploads, rows, shops, scratch))
    assert first == again and len(first) == 3
    audit = {r.upload_id: r.status for r in OJ.stored_audit(spark, scratch).collect()}
    assert audit == {1: "accepted", 2: "accepted", 3: "replay", 4: "unknown_platform"}
    assert OJ.stored_detail(spark, scratch).count() == 5

    latest = {r.order_date: r.batch_id for r in R.latest_snapshots(OJ.stored_snapshots(spark, scratch)).collect()}
    assert latest == {dt.date(2026, 3, 9): "b2", dt.date(2026, 3, 8): "b1"}
    preview = _sorted(R.rollback_preview(OJ.stored_snapshots(spark, scratch), ["b2"]))

    removed = {r.table: r.rows_removed for r in OJ.rollback_order_batches(spark, scratch, ["b2", "nope"]).collect()}
    assert removed == {"raw_orders": 2, "daily_snapshots": 1}
    assert _sorted(R.latest_snapshots(OJ.stored_snapshots(spark, scratch))) == preview
    again = {r.table: r.rows_removed for r in OJ.rollback_order_batches(spark, scratch, ["b2"]).collect()}
    assert again == {"raw_orders": 0, "daily_snapshots": 0}


def test_stream_matches_batch_across_restarts(spark, scratch):
    uploads, rows, shops = _tables(spark)
    batch = _sorted(OJ.ingest_order_uploads(spark, uploads, rows, shops, f"{scratch}/batch"))
    landing, lines = f"{scratch}/landing", f"{scratch}/lines"
    rows.write.partitionBy("upload_id").parquet(lines)
    # Later uploads land first; the stream stops and restarts between the two drops.
    uploads.where("upload_id >= 3").write.option("maxRecordsPerFile", 1).mode("append").parquet(landing)
    stream_order_uploads(spark, landing, lines, shops, f"{scratch}/wh", f"{scratch}/ckpt", files_per_batch=1)
    uploads.where("upload_id < 3").write.option("maxRecordsPerFile", 1).mode("append").parquet(landing)
    streamed = stream_order_uploads(spark, landing, lines, shops, f"{scratch}/wh", f"{scratch}/ckpt", files_per_batch=1)
    assert _sorted(streamed) == batch
    audit = {r.upload_id: r.status for r in OJ.stored_audit(spark, f"{scratch}/wh").collect()}
    assert audit[1] == "accepted" and audit[3] == "replay"
    detail_uploads = {r.upload_id for r in OJ.stored_detail(spark, f"{scratch}/wh").collect()}
    assert detail_uploads == {1, 2}


def test_running_stream_sees_lines_that_land_later(spark, scratch):
    uploads, rows, shops = _tables(spark)
    landing, lines = f"{scratch}/landing", f"{scratch}/lines"
    uploads.limit(0).write.parquet(landing)
    query = start_upload_stream(spark, landing, lines, shops, f"{scratch}/wh", f"{scratch}/ckpt", available_now=False)
    try:
        query.processAllAvailable()
        rows.where("upload_id = 1").write.mode("append").partitionBy("upload_id").parquet(lines)
        uploads.where("upload_id = 1").write.mode("append").parquet(landing)
        deadline = time.monotonic() + 150
        while not (audit := OJ.stored_audit(spark, f"{scratch}/wh").collect()) and query.isActive and time.monotonic() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    assert [(r.upload_id, r.status, r.rows) for r in audit] == [(1, "accepted", 3)]


def test_material_replay_and_rollback(spark, scratch):
    raw = spark.createDataFrame(
        [("m1", T1, "f.csv", 1, " 7 ", "n", None, None, None, None, None, "1,000.5", "0", "0", "0", "0")],
        "batch_id string, upload_time timestamp_ntz, original_filename string, row_no int, material_id string, "
        "material_name string, material_eval string, material_duration string, material_create_time string, "
        "material_source string, tags string, total_cost string, basic_cost string, additional_cost string, "
        "additional_roi string, total_roi string",
    )
    first = MJ.ingest_material_reports(spark, raw, scratch).collect()
    again = MJ.ingest_material_reports(spark, raw, scratch).collect()
    assert first == again and len(first) == 1
    assert first[0].total_cost == 1000.5 and first[0].material_id == "7"
    assert MJ.rollback_material_batch(spark, scratch, "m1").collect()[0].rows_removed == 1
    assert MJ.rollback_material_batch(spark, scratch, "m1").collect()[0].rows_removed == 0
    missing = raw.drop("total_roi")
    try:
        MJ.ingest_material_reports(spark, missing, f"{scratch}/other")
        raise AssertionError("a report without total_roi must be rejected")
    except MJ.MissingColumns:
        pass


def test_video_stream_keeps_first_arrival(spark, scratch):
    def body(plays, link="https://v.clip.example/K1/"):
        return json.dumps({"raw_data": ["t #a", plays, "x", link, "发布时间：2026-01-01 00:00"]}, ensure_ascii=False)

    rows = [(i, dt.datetime(2026, 1, 1, 0, 0, i), b) for i, b in enumerate([body("1"), body("2"), "{bad", body("3", "")], 1)]
    payloads = spark.createDataFrame(rows, "arrival_seq long, received_at timestamp_ntz, body string")
    batch = _sorted(VJ.ingest_video_payloads(spark, payloads, f"{scratch}/batch"))
    landing = f"{scratch}/landing"
    # The later pushes land first, so the stream meets the winning record last.
    payloads.where("arrival_seq >= 2").write.mode("append").parquet(landing)
    stream_video_payloads(spark, landing, f"{scratch}/wh", f"{scratch}/ckpt")
    payloads.where("arrival_seq < 2").write.mode("append").parquet(landing)
    streamed = _sorted(stream_video_payloads(spark, landing, f"{scratch}/wh", f"{scratch}/ckpt"))
    assert streamed == batch
    k1 = [r for r in streamed if r[0] == "K1"][0]
    assert k1[1] == 1 and k1[4] == 1
    tags = VJ.stored_tags(spark, f"{scratch}/wh").where(F.col("ukey") == "K1").collect()
    assert sorted((t.arrival_seq, t.attr_type, t.attr_value) for t in tags) == [(1, "BIZ", "x"), (1, "TOPIC", "a")]
    rejects = VJ.stored_rejects(spark, f"{scratch}/wh").collect()
    assert [(r.arrival_seq, r.reason) for r in rejects] == [(3, "bad_json")]


def test_store_for_reports_has_no_folder_per_batch(spark, tmp_path):
    uploads, rows, shops = _tables(spark)
    by_batch, whole = str(tmp_path / "by-batch"), str(tmp_path / "whole")
    OJ.process_uploads(spark, uploads, rows, shops, by_batch)
    OJ.order_store(spark, uploads, rows, shops, whole)
    assert _sorted(OJ.stored_detail(spark, whole)) == _sorted(OJ.stored_detail(spark, by_batch))
    assert _sorted(OJ.stored_snapshots(spark, whole)) == _sorted(OJ.stored_snapshots(spark, by_batch))
    assert not [p for table in (OJ.DETAIL, OJ.SNAPSHOTS) for p in (tmp_path / "whole" / table).iterdir() if p.is_dir()]


def test_small_batches_are_written_by_several_tasks(spark, tmp_path):
    uploads = spark.createDataFrame(
        [(i, f"b{i}", "douyin", "other", T1, T1, "a.csv", "csv", DOUYIN_HEADER) for i in range(1, 13)], UPLOAD_SCHEMA
    )
    rows = spark.createDataFrame([(i, 1, _line("o1", "2026-03-09")) for i in range(1, 13)], ROWS_SCHEMA)
    OJ.process_uploads(spark, uploads, rows, _shops(spark), str(tmp_path))
    for table in (OJ.DETAIL, OJ.SNAPSHOTS):
        files = list((tmp_path / table).glob("batch_id=*/*.parquet"))
        # A file's name begins with the number of the task that wrote it.
        assert len(files) == 12 and len({f.name.split("-")[1] for f in files}) > 1


def test_new_uploads_do_not_read_earlier_detail(spark, tmp_path):
    uploads, rows, shops = _tables(spark)
    OJ.process_uploads(spark, uploads.where("upload_id = 1"), rows, shops, str(tmp_path))
    for file in (tmp_path / OJ.DETAIL / "batch_id=b1").iterdir():
        # Deliberately unreadable, made up for this test: any attempt to read it fails.
        file.write_bytes(b"not a table")
    OJ.process_uploads(spark, uploads.where("upload_id = 2"), rows, shops, str(tmp_path))
    assert {r.batch_id for r in OJ.stored_snapshots(spark, str(tmp_path)).collect()} == {"b1", "b2"}


def test_lines_are_not_shuffled_to_meet_a_small_batch_plan(spark, tmp_path, monkeypatch, capsys):
    conform, seen = OJ.O.conform_lines, []
    monkeypatch.setattr(OJ.O, "conform_lines", lambda *args: seen.append(conform(*args)) or seen[-1])
    OJ.process_uploads(spark, *_tables(spark), str(tmp_path), by_batch=False)
    capsys.readouterr()
    seen[0].explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rollback_reads_only_the_partitions_it_removes(spark, tmp_path):
    path, schema = str(tmp_path / "t"), spark.createDataFrame([], "n int, k string").schema
    odd = "a:b=c%d [1]"
    rows = spark.createDataFrame([(1, odd), (2, odd), (3, "other"), (4, None)], schema)
    write_partitions(rows, path, key="k")
    # A folder that no table can have, made up for this test: listing the whole table fails on it.
    (tmp_path / "t" / "stray=1").mkdir()
    (tmp_path / "t" / "stray=1" / "x.parquet").write_bytes(b"not a table")
    assert drop_partitions(spark, path, schema, "k", [odd, "unknown", "__HIVE_DEFAULT_PARTITION__"]) == 2
    assert drop_partitions(spark, path, schema, "k", [odd]) == 0
    left = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/k=*")
    assert {r.n for r in left.collect()} == {3, 4}


def test_headers_of_one_manifest_file_are_bound_by_all_cores(spark, tmp_path, monkeypatch):
    gate, seen = OJ.U.gated_uploads, []
    monkeypatch.setattr(OJ.U, "gated_uploads", lambda uploads, rows: seen.append(uploads) or gate(uploads, rows))
    uploads, rows, shops = _tables(spark)
    OJ.process_uploads(spark, uploads.coalesce(1), rows, shops, str(tmp_path), by_batch=False)
    assert seen[0].rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1
