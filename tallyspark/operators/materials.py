"""Ad-material (creative) reports: typing, batch choice, diffs, timelines and ranking.

A report batch is one upload of a creative table. Comparisons reduce the
history to one row per (batch, creative) first, so the longest-running
creative contributes one row per batch, not one per line, to any window.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import MATERIAL_MEASURES, MATERIAL_TEXT_COLUMNS
from ..functions.numbers import lenient_amount, round2
from ..functions.text import WHITESPACE, scrub
from .ranking import global_row_number

MATERIAL_COLUMNS = [
    "batch_id",
    "row_no",
    "upload_time",
    "original_filename",
    *MATERIAL_TEXT_COLUMNS,
    *MATERIAL_MEASURES,
]

DIFF_COLUMNS = (
    ["material_id", "material_name", "tags", "material_create_time", "upload_time"]
    + [f"current_{m}" for m in MATERIAL_MEASURES]
    + [f"diff_{m}" for m in MATERIAL_MEASURES]
)
DIFF_PREVIOUS_COLUMNS = DIFF_COLUMNS[:5] + ["baseline_batch_id"] + DIFF_COLUMNS[5:]


def conform_materials(rows: DataFrame) -> DataFrame:
    """Typed creative rows: text scrubbed (null as ''), measures parsed leniently (bad as 0)."""
    return rows.select(
        "batch_id",
        "row_no",
        "upload_time",
        "original_filename",
        *[scrub(F.col(c)).alias(c) for c in MATERIAL_TEXT_COLUMNS],
        *[lenient_amount(F.col(c)).alias(c) for c in MATERIAL_MEASURES],
    )


def material_batch_list(rows: DataFrame) -> DataFrame:
    """One row per report batch, newest first by upload time then batch id."""
    batches = rows.groupBy("batch_id").agg(
        F.max("upload_time").alias("upload_time"),
        F.max(F.col("original_filename").cast("string")).alias("original_filename"),
        F.count(F.lit(1)).alias("record_count"),
    )
    return global_row_number(batches, [F.col("upload_time").desc(), F.col("batch_id").desc()], "rank")


def batch_choice(rows: DataFrame, target: str | None = None) -> tuple[Column, Column]:
    """The target batch, newest by default, and the newest batch before it, as structs of upload_time and batch_id.

    Both are scalar subqueries of the plan that uses them. An unknown target gives nulls, as does a first batch's predecessor.
    """
    place = F.struct("upload_time", "batch_id")
    batches = rows.groupBy("batch_id").agg(F.max("upload_time").alias("upload_time"))
    named = batches if target is None else batches.where(F.col("batch_id") == target)
    latest = named.agg(F.max(place)).scalar()
    return latest, batches.where(place < latest).agg(F.max(place)).scalar()


def resolve_batches(rows: DataFrame, target: str | None = None) -> DataFrame:
    """``latest_batch, prev_batch`` in one row; none for an unknown target."""
    latest, before = batch_choice(rows, target)
    one = rows.sparkSession.range(1)
    return one.select(latest["batch_id"].alias("latest_batch"), before["batch_id"].alias("prev_batch")).where("latest_batch is not null")


def _diff_select(matched: Column, baseline_prefix: str) -> list[Column]:
    cols = [F.col(c) for c in ["material_id", "material_name", "tags", "material_create_time", "upload_time"]]
    cols += [round2(F.col(m)).alias(f"current_{m}") for m in MATERIAL_MEASURES]
    cols += [
        F.when(matched, round2(F.col(m) - F.col(f"{baseline_prefix}{m}"))).otherwise(F.lit(0.0)).alias(f"diff_{m}")
        for m in MATERIAL_MEASURES
    ]
    return cols


def material_diff(materials: DataFrame, target: str | Column, baseline: str | Column) -> DataFrame:
    """Left join of the target batch to the baseline batch on creative id.

    Unmatched creatives get zero deltas; repeats in either batch fan out;
    creatives only in the baseline are not listed.
    """
    return _diff_pairs(materials, target, baseline).select(*DIFF_COLUMNS)


def _diff_pairs(materials: DataFrame, target: str | Column, baseline: str | Column) -> DataFrame:
    cur = materials.where(F.col("batch_id") == target)
    base = materials.where(F.col("batch_id") == baseline).select(
        F.col("material_id").alias("_b_id"), *[F.col(m).alias(f"_b_{m}") for m in MATERIAL_MEASURES]
    )
    joined = cur.join(base, cur.material_id == base._b_id, "left")
    return joined.select(*_diff_select(F.col("_b_id").isNotNull(), "_b_"), F.col("_b_id"))


def one_per_batch(materials: DataFrame) -> DataFrame:
    """One row per (batch, creative): the greatest measures, ties by smallest row_no."""
    rest = [c for c in MATERIAL_COLUMNS if c not in MATERIAL_MEASURES + ["batch_id", "material_id", "row_no"]]
    best = F.max(
        F.struct(*[F.col(m) for m in MATERIAL_MEASURES], (-F.col("row_no")).alias("_neg_row"), *[F.col(c) for c in rest])
    ).alias("_best")
    reduced = materials.groupBy("batch_id", "material_id").agg(best)
    return reduced.select(
        "batch_id",
        (-F.col("_best._neg_row")).cast("int").alias("row_no"),
        *[F.col(f"_best.{c}").alias(c) for c in ["upload_time", "original_filename"]],
        "material_id",
        *[F.col(f"_best.{c}").alias(c) for c in MATERIAL_TEXT_COLUMNS if c != "material_id"],
        *[F.col(f"_best.{m}").alias(m) for m in MATERIAL_MEASURES],
    ).select(*MATERIAL_COLUMNS)


def material_diff_previous(materials: DataFrame, target: str | Column, target_time) -> DataFrame:
    """Each creative of the target batch against its own latest earlier observation.

    The baseline of a creative is found by one aggregate over the earlier
    batches (partial, so a creative present in every batch costs one combined
    row per map task), then joined to the target batch.
    """
    reduced = one_per_batch(materials)
    cur = reduced.where(F.col("batch_id") == target)
    earlier = (F.col("upload_time") < F.lit(target_time)) | (
        (F.col("upload_time") == F.lit(target_time)) & (F.col("batch_id") < F.lit(target))
    )
    base = (
        reduced.where(earlier)
        .groupBy("material_id")
        .agg(F.max(F.struct("upload_time", "batch_id", *MATERIAL_MEASURES)).alias("_b"))
        .select(
            F.col("material_id").alias("_b_id"),
            F.col("_b.batch_id").alias("baseline_batch_id"),
            *[F.col(f"_b.{m}").alias(f"_b_{m}") for m in MATERIAL_MEASURES],
        )
    )
    joined = cur.join(base, cur.material_id == base._b_id, "left")
    cols = _diff_select(F.col("_b_id").isNotNull(), "_b_")
    return joined.select(*cols[:5], "baseline_batch_id", *cols[5:])


def material_timeline(materials: DataFrame, as_of=None) -> DataFrame:
    """Each creative's observations up to ``as_of``, newest first, with the previous one's measures."""
    reduced = one_per_batch(materials)
    if as_of is not None:
        reduced = reduced.where(F.col("upload_time") <= F.lit(as_of).cast("timestamp_ntz"))
    w = Window.partitionBy("material_id").orderBy("upload_time", "batch_id")
    newest = Window.partitionBy("material_id").orderBy(F.col("upload_time").desc(), F.col("batch_id").desc())
    prev = F.lag(F.struct("batch_id", *MATERIAL_MEASURES)).over(w)
    t = reduced.withColumn("_prev", prev).withColumn("obs_rank", F.row_number().over(newest).cast("int"))
    return t.select(
        "material_id",
        "batch_id",
        "upload_time",
        "obs_rank",
        "total_cost",
        F.col("_prev.batch_id").alias("prev_batch_id"),
        *[F.col(f"_prev.{m}").alias(f"prev_{m}") for m in MATERIAL_MEASURES],
    )


def search_terms(keywords: str | None) -> list[str]:
    """Keywords split on ',', full-width comma, CR and LF, stripped, empties dropped."""
    parts = re.split("[,，\r\n]", keywords or "")
    return [p.strip(WHITESPACE) for p in parts if p.strip(WHITESPACE)]


def search_materials(diff: DataFrame, keywords: str | None) -> DataFrame:
    """Rows whose name or id contains any term, literally and ignoring case."""
    terms = [t.lower() for t in search_terms(keywords)]
    if not terms:
        return diff
    name = F.lower(F.col("material_name"))
    mid = F.lower(F.col("material_id"))
    cond = F.lit(False)
    for t in terms:
        cond = cond | name.contains(F.lit(t)) | mid.contains(F.lit(t))
    return diff.where(cond)


def material_trends(diff: DataFrame) -> DataFrame:
    def direction(c: Column) -> Column:
        return F.when(c > 0, "up").when(c < 0, "down").otherwise("flat")

    return diff.select(
        "material_id",
        *[direction(F.col(f"diff_{m}")).alias(f"dir_{m}") for m in MATERIAL_MEASURES],
        *[F.abs(F.col(f"diff_{m}")).alias(f"mag_{m}") for m in MATERIAL_MEASURES],
    )


RANKABLE = MATERIAL_MEASURES + ["material_create_time"]


def rank_materials(diff: DataFrame, by: str = "total_cost", descending: bool = True) -> DataFrame:
    """Rank diff rows by a current measure or creation time; ties by material id ascending."""
    if by not in RANKABLE:
        raise ValueError(f"by must be one of {RANKABLE}")
    value = (
        F.coalesce(F.col("material_create_time"), F.lit(""))
        if by == "material_create_time"
        else F.coalesce(F.col(f"current_{by}"), F.lit(0.0))
    )
    ordered = diff.withColumn("_v", value)
    key = F.col("_v").desc() if descending else F.col("_v").asc()
    return global_row_number(ordered, [key, F.col("material_id").asc()], "rank").select("material_id", "rank")


def creative_lifecycle(materials: DataFrame) -> DataFrame:
    """Per creative: first and last batch, times, distinct batches and rows."""
    order = F.struct("upload_time", "batch_id")
    agg = materials.groupBy("material_id").agg(
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
        F.count_distinct("batch_id").alias("batches_present"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select(
        "material_id",
        F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_last.batch_id").alias("last_batch_id"),
        F.col("_first.upload_time").alias("first_seen"),
        F.col("_last.upload_time").alias("last_seen"),
        "batches_present",
        "row_count",
    )


def material_batch_summary(materials: DataFrame) -> DataFrame:
    """Per report batch: spend, blended return, and creatives that are new, continued, back after a gap or gone.

    Batches are numbered in order of time. Each creative then looks at the numbers
    of its own batches before and after this one, so a gap is a jump in them; one
    that is gone counts for the batch in which it is first missing. The blended
    return weighs each creative's by its cost, and is null without any cost.
    """
    reduced = one_per_batch(materials)
    times = materials.groupBy("batch_id").agg(F.max("upload_time").alias("upload_time"))
    batches = global_row_number(times, [F.col("upload_time"), F.col("batch_id")], "seq")
    own = Window.partitionBy("material_id").orderBy("seq")
    seen = reduced.select("batch_id", "material_id", "total_cost", "total_roi").join(batches.select("batch_id", "seq"), "batch_id")
    seen = seen.withColumn("before", F.lag("seq").over(own)).withColumn("after", F.lead("seq").over(own))
    here, spent = F.struct("seq", F.lit(True).alias("present")), F.col("total_cost")
    missing = F.when(F.col("after").isNull() | (F.col("after") > F.col("seq") + 1), F.struct((F.col("seq") + 1).alias("seq"), F.lit(False).alias("present")))
    events = seen.select("before", "total_cost", "total_roi", F.explode(F.array(here, missing)).alias("at")).select("*", "at.*").where("seq is not null")
    present = F.col("present")
    sums = events.groupBy("seq").agg(
        F.count_if(present).alias("creatives"),
        F.count_if(present & F.col("before").isNull()).alias("new_count"),
        F.count_if(present & (F.col("before") == F.col("seq") - 1)).alias("continued_count"),
        F.count_if(present & (F.col("before") < F.col("seq") - 1)).alias("returned_count"),
        F.count_if(~present).alias("gone_count"),
        F.sum(F.when(present, 0.0).otherwise(spent)).alias("gone_cost"),
        F.sum(F.when(present, spent).otherwise(0.0)).alias("total_cost"),
        F.sum(F.when(present, spent * F.col("total_roi"))).alias("_returned"),
    )
    return batches.join(sums, "seq").select(
        "batch_id", "upload_time", "creatives", "new_count", "continued_count", "returned_count", "gone_count", "gone_cost", "total_cost",
        F.try_divide("_returned", "total_cost").alias("blended_roi"),
    )


REPORT_COLUMNS = (
    DIFF_COLUMNS[:5] + ["baseline_batch_id", "prev_batch"] + DIFF_COLUMNS[5:] + ["rank"]
)


def material_diff_report(
    materials: DataFrame,
    target: str | None = None,
    baseline: str | None = None,
    keywords: str | None = None,
) -> DataFrame:
    """Pick batches, diff each creative, filter by search terms, rank by current total cost."""
    latest, before = batch_choice(materials, target)
    if baseline is None:
        rows = material_diff_previous(materials, latest["batch_id"], latest["upload_time"])
    else:
        d = _diff_pairs(materials, latest["batch_id"], baseline)
        rows = d.withColumn("baseline_batch_id", F.when(F.col("_b_id").isNotNull(), F.lit(baseline))).drop("_b_id")
    rows = search_materials(rows, keywords).withColumn("prev_batch", before["batch_id"])
    tie_breaks = [F.col(c).asc_nulls_first() for c in REPORT_COLUMNS if c not in ("rank", "current_total_cost", "material_id")]
    ranked = global_row_number(
        rows, [F.col("current_total_cost").desc(), F.col("material_id").asc(), *tie_breaks], "rank"
    )
    return ranked.select(*REPORT_COLUMNS)
