"""Order days and creatives over several uploads, and tags over the video library, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyspark import queries as q
from tallyspark.operators import materials as M
from tallyspark.operators import orders as O
from tallyspark.operators import reports as R
from tallyspark.operators.ranking import exact_median


@pytest.fixture(scope="module")
def data(spark, data_root):
    return q.OrderData(spark, str(data_root / "odd"))


@pytest.fixture(scope="module")
def lines(data):
    flags = O.order_flags()
    return data.reportable.select("*", *[c.alias(n) for n, c in flags.items()]).collect()


def _day(r):
    return r.platform, r.shop_name, r.sku_code, r.order_date


def _state(r):
    shipped = (r.ship_time or "").strip().lower() not in ("", "-", "nan")
    return f"{'paid' if r.is_paid else 'unpaid'}/{'shipped' if shipped else 'unshipped'}/{r.order_status}/{r.refund_status}"


def test_batch_summary_follows_each_creative(spark):
    days = {"b1": 1, "b2": 2, "b3": 3, "b4": 3}
    cost = {"b1": {"x": 5.0, "y": 1.0, "": 2.0}, "b2": {"y": 3.0}, "b3": {"x": 4.0, "z": 0.0}, "b4": {"x": 1.0, "y": 2.0}}
    rows = [(b, n, m, c) for b, of in cost.items() for n, (m, c) in enumerate(of.items())] + [("b1", 9, "x", 4.0)]
    table = spark.createDataFrame(rows, "batch_id string, row_no int, material_id string, total_cost double")
    table = table.withColumn("upload_time", F.make_timestamp_ntz(F.lit(2026), F.lit(1), F.element_at(F.create_map(*[F.lit(v) for kv in days.items() for v in kv]), "batch_id"), F.lit(0), F.lit(0), F.lit(0)))
    others = {c: F.lit(2.0) if c in M.MATERIAL_MEASURES else F.lit("") for c in M.MATERIAL_COLUMNS if c not in table.columns}
    got = {r.batch_id: tuple(r)[2:] for r in M.material_batch_summary(table.withColumns(others)).collect()}
    assert got == {
        "b1": (3, 3, 0, 0, 0, 0.0, 8.0, 2.0),
        "b2": (1, 0, 1, 0, 2, 7.0, 3.0, 2.0),
        "b3": (2, 1, 0, 1, 1, 3.0, 4.0, 2.0),
        "b4": (2, 0, 1, 1, 1, 0.0, 3.0, 2.0),
    }


def test_tag_performance_equals_plain_python(spark, data_root):
    keyed = q.VideoData(spark, str(data_root / "odd")).keyed
    tagged = q.V.tagged_library(keyed).collect()
    plays, uses = {r.ukey: r.most_plays for r in tagged}, defaultdict(set)
    for r in tagged:
        for kind, tags in (("TOPIC", r.topics), ("BIZ", r.biz_tags)):
            for tag in tags:
                uses[kind, tag].add(r.ukey)
    got = q.tag_performance(spark, str(data_root / "odd")).collect()
    assert {(r.attr_type, r.attr_value) for r in got} == uses.keys() and len(got) == len(uses)
    for r in got:
        of = uses[r.attr_type, r.attr_value]
        assert (r.videos, r.total_plays, r.median_plays) == (len(of), sum(plays[k] for k in of), median(plays[k] for k in of))
        assert r.top_ukey == min(of, key=lambda k: (-plays[k], k.encode()))
    for kind in ("TOPIC", "BIZ"):
        ranked = sorted((r for r in got if r.attr_type == kind), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert ranked == sorted(ranked, key=lambda r: (-r.total_plays, r.attr_value.encode()))


def test_exact_median_over_wide_values(spark):
    groups = {"a": [5], "b": [1, 70_000], "c": [0, 0, 65_536, 200_000], "d": [3, 9, 9, 10**9, 10**12], "e": [-70_000, 4]}
    rows = [(k, v) for k, of in groups.items() for v in of]
    got = {r.k: r["median"] for r in exact_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()}
    assert got == {k: median(v) for k, v in groups.items()}
