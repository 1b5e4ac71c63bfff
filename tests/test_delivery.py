"""The delivery job with a sender made up for the tests: failures, repeats, and a second run on the same day."""

from __future__ import annotations

import datetime as dt

from tallyspark.plans import sync_job as SJ

AT = dt.datetime(2026, 3, 1, 9, 0)
REQUESTS = "request_id long, requested_at timestamp_ntz, video_keys array<string>"


def sender(ukey, link):
    """Fails on one key, breaks on another, and takes empty links as none."""
    if ukey == "down":
        return False, "busy"
    if ukey == "broken":
        raise ValueError("no such table")
    return (True, None) if (link is None) == (ukey == "bare") else (False, "wrong link")


def test_every_attempt_gives_a_receipt_and_synced_videos_are_skipped(spark, scratch):
    library = spark.createDataFrame([("a", "u1"), ("b", "u2"), ("bare", ""), ("down", "u3"), ("broken", "u4")], "ukey string, share_url string")
    deliver = lambda outbox: SJ.deliver_outbox(outbox, sender)
    hour = dt.timedelta(hours=1)
    first = spark.createDataFrame([(1, AT, ["a", "a", "bare", "down", "who", "broken"]), (2, AT + hour, ["a", "down"]), (3, AT, [])], REQUESTS)
    counts = {tuple(r) for r in SJ.sync_videos(spark, first, library, scratch, deliver).collect()}
    assert counts == {(1, 5, 2, 3), (2, 2, 0, 2)}

    def receipts():
        return sorted((r.request_id, r.ukey, r.ok, r.error) for r in SJ.stored_receipts(spark, scratch).collect())

    once = [(1, "a", True, None), (1, "bare", True, None), (1, "broken", False, "ValueError: no such table"), (1, "down", False, "busy"), (2, "down", False, "busy")]
    assert receipts() == once

    # Another run on the same day: its outbox joins the earlier one, and a delivered video is not sent again.
    second = spark.createDataFrame([(4, AT + 2 * hour, ["a", "b"])], REQUESTS)
    assert [tuple(r) for r in SJ.sync_videos(spark, second, library, scratch, deliver).collect()] == [(4, 2, 1, 1)]
    assert receipts() == sorted([*once, (4, "b", True, None)])
    outbox = {(r.request_id, r.ukey): r.status for r in spark.read.parquet(f"{scratch}/sync_outbox").collect()}
    assert outbox == {
        (1, "a"): "send", (1, "bare"): "send", (1, "down"): "send", (1, "broken"): "send", (1, "who"): "unknown",
        (2, "a"): "already_synced", (2, "down"): "send", (4, "a"): "already_synced", (4, "b"): "send",
    }
    synced = {r.ukey for r in SJ.synced_library(spark, library, scratch).where("synced").collect()}
    assert synced == {"a", "b", "bare"}

    # The first requests again: only what failed is tried once more.
    SJ.sync_videos(spark, first, library, scratch, deliver)
    assert receipts() == sorted([*once, (4, "b", True, None), *[r for r in once if not r[2]]])
