"""Queries without a SQL restatement, checked against brute-force pandas versions on the samples."""

from __future__ import annotations

import pytest

from tallyspark import queries as q


def _blank(v) -> bool:
    return v is None or str(v).strip().lower() in ("", "-", "nan")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_order_state(spark, data_root, folder):
    source = str(data_root / folder)
    detail = q.conform_orders(spark, source).toPandas()
    keyed = detail[~detail["order_id"].map(_blank)]
    newest = keyed.sort_values(["update_at", "batch_id"]).groupby(["platform", "shop_name", "order_id"]).tail(1)
    winners = set(zip(newest["platform"], newest["shop_name"], newest["order_id"], newest["batch_id"]))
    expected = sorted(
        (r.batch_id, r.row_no)
        for r in detail.itertuples()
        if _blank(r.order_id) or (r.platform, r.shop_name, r.order_id, r.batch_id) in winners
    )
    got = sorted((r.batch_id, r.row_no) for r in q.latest_order_state(spark, source).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_videos_keeps_first_arrival(spark, data_root, folder):
    source = str(data_root / folder)
    conformed = q.conform_videos(spark, source).toPandas()
    first = conformed.sort_values("arrival_seq").groupby("ukey").head(1)
    expected = sorted(zip(first["ukey"], first["arrival_seq"], first["play_count"]))
    got = sorted((r.ukey, r.first_arrival_seq, r.play_count) for r in q.dedupe_videos(spark, source).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_outbox(spark, data_root, folder):
    source = str(data_root / folder)
    library = {r.ukey for r in q.dedupe_videos(spark, source).select("ukey").collect()}
    requests = spark.read.parquet(f"{source}/sync_requests.parquet").toPandas()
    receipts = spark.read.parquet(f"{source}/delivery_receipts.parquet").toPandas()
    when = {r.request_id: (r.requested_at, r.request_id) for r in requests.itertuples()}
    first_ok = {}
    for r in receipts[receipts["ok"]].itertuples():
        if r.request_id in when:
            first_ok[r.ukey] = min(first_ok.get(r.ukey, when[r.request_id]), when[r.request_id])
    expected = set()
    for r in requests.itertuples():
        for key in set(k for k in r.video_keys if k is not None):
            if key not in library:
                status = "unknown"
            elif key in first_ok and first_ok[key] < when[r.request_id]:
                status = "already_synced"
            else:
                status = "send"
            expected.add((r.request_id, key, status))
    got = {(r.request_id, r.ukey, r.status) for r in q.sync_outbox(spark, source).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_video_tags_match_python_regex(spark, data_root, folder):
    import re

    source = str(data_root / folder)
    keyed = q.VideoData(spark, source).keyed.select("arrival_seq", "items").collect()
    expected = set()
    for r in keyed:
        items = r["items"]
        for pos, tag in enumerate(re.findall(r"#([^\W]+)", items[0] or ""), start=1):
            expected.add((r.arrival_seq, "TOPIC", pos, tag))
        lines = [line.strip() for line in (items[2] or "").strip().split("\n") if line.strip()]
        if not (lines and all(re.fullmatch(r"[0-9]+", line) for line in lines)):
            parts = [p for p in re.split(r"[、\s]+", (items[2] or "").strip()) if p]
            for pos, tag in enumerate(parts, start=1):
                expected.add((r.arrival_seq, "BIZ", pos, tag))
    got = {(r.arrival_seq, r.attr_type, r.pos, r.attr_value) for r in q.video_tags(spark, source).collect()}
    assert got == expected


def _plays(text) -> int:
    from decimal import Decimal, InvalidOperation

    s = str(text or "").strip().replace(",", "")
    if "亿" in s:
        return 0
    scale = 1
    if "万" in s:
        s, scale = s.split("万", 1)[0].strip(), 10000
    try:
        return int(Decimal(s) * scale) if s and s.lstrip("+-").replace(".", "", 1).isdigit() else 0
    except InvalidOperation:
        return 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_video_keys_and_plays_match_python(spark, data_root, folder):
    import hashlib
    import re

    source = str(data_root / folder)
    keyed = q.VideoData(spark, source).keyed.select("arrival_seq", "items").collect()
    expected = {}
    for r in keyed:
        items = r["items"]
        text = items[3] if items[3] not in (None, "") else "".join("None" if i is None else i for i in items)
        found = re.search(r"v\.clip\.example/(\w+)/", text)
        ukey = found.group(1) if found else hashlib.md5(text.encode("utf-8")).hexdigest()
        expected[r.arrival_seq] = (ukey, _plays(items[1]))
    got = {r.arrival_seq: (r.ukey, r.play_count) for r in q.conform_videos(spark, source).collect()}
    assert got == expected
