"""Nothing is lost or changed when inputs are large, late, repeated or malformed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.operators import videos as V
from tallyspark.operators.ranking import global_row_number
from tallyspark.plans import sync_job, videos_job
from tallyspark.sources.exports import read_csv_exports

NOW = dt.datetime(2026, 1, 1)


def test_ranks_are_distinct_and_in_order_on_many_rows(spark, scratch):
    rows = spark.range(600_000).select(F.xxhash64("id").alias("k"), F.repeat(F.col("id").cast("string"), 20).alias("wide"))
    global_row_number(rows, [F.col("k")], partitions=16).write.parquet(f"{scratch}/ranked")
    ranked = spark.read.parquet(f"{scratch}/ranked")
    assert ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (600_000, 1, 600_000)
    spread = ranked.groupBy(F.floor(F.col("rank") / 1000).alias("g")).agg(F.min("k").alias("low"), F.max("k").alias("high")).orderBy("g").collect()
    assert all(a.high < b.low for a, b in zip(spread, spread[1:]))


def test_csv_text_after_the_first_blocks_and_extra_cells_are_kept(spark, tmp_path):
    lines = ["a,c"] + ["x,y"] * 40_000 + ["订单,退款", "1,2,3"]
    (tmp_path / "late.csv").write_bytes("\n".join(lines).encode("gb18030"))
    cells = [r.cells for r in read_csv_exports(spark, str(tmp_path)).orderBy("row_no").collect()]
    assert len(cells) == 40_002 and cells[0] == ["x", "y"]
    assert cells[-2:] == [["订单", "退款"], ["1", "2", "3"]]


def _payloads(spark, *rows):
    # Made-up video records: arrival number and short link id.
    made = [(seq, NOW, '{"raw_data": ["t #a", "1", "x", "https://v.clip.example/%s/", "d"]}' % link) for seq, link in rows]
    return spark.createDataFrame(made, "arrival_seq long, received_at timestamp_ntz, body string")


def test_a_second_video_load_keeps_the_first(spark, scratch):
    videos_job.ingest_video_payloads(spark, _payloads(spark, (5, "aa"), (6, "bb")), scratch)
    library = videos_job.ingest_video_payloads(spark, _payloads(spark, (7, "cc"), (8, "aa")), scratch)
    assert {r.ukey: r.first_arrival_seq for r in library.collect()} == {"aa": 5, "bb": 6, "cc": 7}


def test_a_late_earlier_arrival_leaves_one_row_per_key(spark, scratch):
    videos_job.process_payloads(spark, _payloads(spark, (5, "aa")), scratch, "one")
    videos_job.process_payloads(spark, _payloads(spark, (2, "aa")), scratch, "two")
    assert [(r.ukey, r.first_arrival_seq) for r in videos_job.stored_library(spark, scratch).collect()] == [("aa", 2)]
    assert {r.arrival_seq for r in videos_job.stored_tags(spark, scratch).collect()} == {2}


def test_a_second_sync_keeps_earlier_receipts(spark, scratch):
    library = V.dedupe_videos(V.conform_videos(V.key_videos(V.read_video_payloads(_payloads(spark, (1, "aa"))).where("accepted"))))
    requests = spark.createDataFrame([(1, NOW, ["aa"])], "request_id long, requested_at timestamp_ntz, video_keys array<string>")
    schema = "receipt_id long, request_id long, ukey string, attempted_at timestamp_ntz, ok boolean, error string"
    for receipt in (10, 11, 11):
        sync_job.record_receipts(spark, spark.createDataFrame([(receipt, 1, "aa", NOW, True, None)], schema), scratch)
        sync_job.sync_videos(spark, requests, library, scratch).collect()
    assert sorted(r.receipt_id for r in sync_job.stored_receipts(spark, scratch).collect()) == [10, 11]


def test_bodies_with_trailing_text_are_rejected_and_plays_truncated(spark):
    good = '{"raw_data": ["t", "1", "x", "l", "d"]}'
    rows = spark.createDataFrame([(1, NOW, good), (2, NOW, good + " more"), (3, NOW, good + "}")], "arrival_seq long, received_at timestamp_ntz, body string")
    assert {r.arrival_seq: r.reason for r in V.read_video_payloads(rows).collect()} == {1: None, 2: "bad_json", 3: "bad_json"}
    plays = {"12.9999999": 12, "0.99999999万": 9999, "1.5万": 15000, "-1.5万": -15000, ".5万": 5000, "1,234": 1234, "1.1亿": 0, "n/a": 0, "": 0}
    texts = spark.createDataFrame([(p,) for p in plays], "p string")
    assert {r.p: r.n for r in texts.select("p", V.play_count(F.col("p")).alias("n")).collect()} == plays
