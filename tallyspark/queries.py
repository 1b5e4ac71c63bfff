"""Ready-to-run jobs over a folder of raw input tables, one function per report.

Each function takes a SparkSession and the folder holding the raw tables
(``order_uploads``, ``order_export_rows``, ``shop_directory``,
``ad_material_rows``, ``video_payloads``, ``sync_requests``,
``delivery_receipts`` as Parquet) and returns a lazy DataFrame. Parameters
that a user would pick interactively (a day, a target batch) default to
values derived from the data itself, so every job runs over the whole tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT_ALIAS_SHOP
from .operators import materials as M
from .operators import orders as O
from .operators import refund_risk as K
from .operators import reports as R
from .operators import sync as S
from .operators import uploads as U
from .operators import videos as V
from .plans import materials_job as MJ
from .plans import orders_job as OJ
from .plans import sync_job as SJ
from .plans import videos_job as VJ
from .plans.store import files_name
from .session import warehouse_for
from .sources.tables import ORDER_EXPORT_ROWS, ORDER_UPLOADS, SHOP_DIRECTORY, Inputs, table_path


def job_warehouse(spark: SparkSession, source: str, job: str) -> str:
    """Where a job keeps the tables it writes for one input folder."""
    return f"{warehouse_for(spark, source)}/{job}"


class OrderData:
    """The order reports' stages over one input folder.

    Every upload is stored first, once for each state of the input files; the
    reports then read the stored detail and snapshots, not the raw lines.
    """

    def __init__(self, spark: SparkSession, source: str, alias_shop: str = DEFAULT_ALIAS_SHOP):
        self.spark = spark
        self.inputs = t = Inputs(spark, source)
        state = files_name(spark, [table_path(source, n) for n in (ORDER_UPLOADS, ORDER_EXPORT_ROWS, SHOP_DIRECTORY)])
        place = f"{job_warehouse(spark, source, 'order-reports')}/{state}"
        self.warehouse = OJ.order_store(spark, t.order_uploads, t.order_export_rows, t.shop_directory, place, alias_shop)

    @cached_property
    def detail(self) -> DataFrame:
        return OJ.stored_detail(self.spark, self.warehouse)

    @cached_property
    def reportable(self) -> DataFrame:
        return O.reportable_orders(self.detail)

    @cached_property
    def classified(self) -> DataFrame:
        """Reportable lines with their pre-ship refund flag."""
        return self.reportable.withColumn("is_pre_refund", O.order_flags()["is_pre_refund"])

    @cached_property
    def snapshots(self) -> DataFrame:
        return OJ.stored_snapshots(self.spark, self.warehouse)

    @cached_property
    def latest(self) -> DataFrame:
        return R.latest_snapshots(self.snapshots)

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        """Every snapshot in report form."""
        return R.snapshot_report(self.snapshots)

    @cached_property
    def report_rows(self) -> DataFrame:
        return R.latest_report_rows(self.snapshot_rows)

    @cached_property
    def global_report(self) -> DataFrame:
        return R.global_refund_report(self.report_rows)

    @cached_property
    def history(self) -> DataFrame:
        return R.report_history(self.global_report, self.snapshot_rows)

    def newest_batch(self):
        """The most recently measured batch that produced snapshots, as a scalar subquery."""
        return self.snapshots.select(F.max(F.struct("stat_date", "batch_id")).getField("batch_id")).scalar()

    def newest_order_day(self):
        """The latest order day with a snapshot, as a scalar subquery of the same plan."""
        return self.snapshots.select(F.max("order_date")).scalar()


# --- order uploads -----------------------------------------------------------


def validate_exports(spark: SparkSession, source: str) -> DataFrame:
    return OJ.store_export_audit(spark, Inputs(spark, source).order_uploads, job_warehouse(spark, source, "audits"))


def check_time_column(spark: SparkSession, source: str) -> DataFrame:
    t = Inputs(spark, source)
    return U.check_time_column(t.order_uploads, t.order_export_rows)


def order_upload_audit(spark: SparkSession, source: str) -> DataFrame:
    t = Inputs(spark, source)
    return U.order_upload_audit(t.order_uploads, t.order_export_rows)


def scrub_export_cells(spark: SparkSession, source: str) -> DataFrame:
    return O.scrub_export_cells(Inputs(spark, source).order_export_rows)


def harmonize_headers(spark: SparkSession, source: str) -> DataFrame:
    return U.harmonize_headers(Inputs(spark, source).order_uploads)


def resolve_columns(spark: SparkSession, source: str) -> DataFrame:
    return U.resolve_columns(Inputs(spark, source).order_uploads)


def attach_shop_rules(spark: SparkSession, source: str) -> DataFrame:
    t = Inputs(spark, source)
    return U.attach_shop_rules(t.order_uploads, t.order_export_rows, t.shop_directory)


def conform_orders(spark: SparkSession, source: str) -> DataFrame:
    return OrderData(spark, source).detail


def attribute_sku(spark: SparkSession, source: str) -> DataFrame:
    return O.attribute_sku(OrderData(spark, source).detail)


def normalize_order_dates(spark: SparkSession, source: str) -> DataFrame:
    return O.normalize_order_dates(OrderData(spark, source).detail)


def reportable_orders(spark: SparkSession, source: str) -> DataFrame:
    return OrderData(spark, source).reportable


def classify_orders(spark: SparkSession, source: str) -> DataFrame:
    return O.classify_orders(OrderData(spark, source).reportable)


def daily_metrics(spark: SparkSession, source: str) -> DataFrame:
    return OrderData(spark, source).snapshots


def latest_order_state(spark: SparkSession, source: str) -> DataFrame:
    return O.latest_order_state(OrderData(spark, source).detail)


# --- refund reports ----------------------------------------------------------


def latest_snapshots(spark: SparkSession, source: str) -> DataFrame:
    return OrderData(spark, source).latest


def snapshot_report(spark: SparkSession, source: str) -> DataFrame:
    return OrderData(spark, source).report_rows


def settled_weeks(spark: SparkSession, source: str) -> DataFrame:
    return R.settled_weeks(OrderData(spark, source).report_rows)


def converge_weeks(spark: SparkSession, source: str) -> DataFrame:
    return R.converge_weeks(OrderData(spark, source).report_rows)


def global_refund_report(spark: SparkSession, source: str, shop: str | None = None) -> DataFrame:
    """The report rows of one shop or all, in reading order: shop, SKU, then period."""
    return R.global_refund_report(OrderData(spark, source).report_rows, shop).orderBy(*R.SECTION_KEYS, "period_start")


def fold_half_month(spark: SparkSession, source: str) -> DataFrame:
    return R.fold_half_month(OrderData(spark, source).report_rows)


def snapshot_movement(spark: SparkSession, source: str) -> DataFrame:
    return R.snapshot_movement(OrderData(spark, source).snapshots)


def order_batch_list(spark: SparkSession, source: str) -> DataFrame:
    return R.order_batch_list(OrderData(spark, source).snapshots).orderBy("rank")


def rollback_preview(spark: SparkSession, source: str, batches: str | None = None) -> DataFrame:
    """Latest snapshots as they would be without the named batches (ids with commas between), by default the newest."""
    data = OrderData(spark, source)
    return R.rollback_preview(data.snapshots, batches.split(",") if batches else data.newest_batch())


def daily_scorecard(spark: SparkSession, source: str, day: str | None = None) -> DataFrame:
    """Scorecard of one order day, by default the latest that has snapshots, by platform, shop and SKU."""
    data = OrderData(spark, source)
    return R.daily_scorecard(data.latest, data.classified, day or data.newest_order_day()).orderBy(*R.SECTION_KEYS)


def abnormal_orders(spark: SparkSession, source: str, day: str | None = None) -> DataFrame:
    data = OrderData(spark, source)
    return R.abnormal_orders(data.latest, data.classified, day)


def refund_alerts(spark: SparkSession, source: str) -> DataFrame:
    return R.refund_alerts(OrderData(spark, source).global_report)


def report_history(spark: SparkSession, source: str) -> DataFrame:
    return OrderData(spark, source).history.orderBy(*R.SECTION_KEYS, "period_start", "snapshot_seq")


def flagged_refund_report(spark: SparkSession, source: str) -> DataFrame:
    return R.flagged_refund_report(OrderData(spark, source).history)


def label_report(spark: SparkSession, source: str) -> DataFrame:
    return R.label_report(OrderData(spark, source).history)


def report_layout(spark: SparkSession, source: str) -> DataFrame:
    return R.report_layout(OrderData(spark, source).history)


def refund_risk(spark: SparkSession, source: str) -> DataFrame:
    """Orders under way halfway through the uploads, by how likely they are to end in a refund."""
    data = OrderData(spark, source)
    return K.refund_risk(data.reportable, K.halfway(data.detail))


# --- ad materials ------------------------------------------------------------


def _materials(spark: SparkSession, source: str) -> DataFrame:
    return M.conform_materials(Inputs(spark, source).ad_material_rows)


def conform_materials(spark: SparkSession, source: str) -> DataFrame:
    return _materials(spark, source)


def material_batch_list(spark: SparkSession, source: str) -> DataFrame:
    return M.material_batch_list(Inputs(spark, source).ad_material_rows).orderBy("rank")


def resolve_batches(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return M.resolve_batches(Inputs(spark, source).ad_material_rows, target)


def material_diff(spark: SparkSession, source: str, target: str | None = None, baseline: str | None = None) -> DataFrame:
    """The target batch, newest by default, against the baseline, by default the batch just before it."""
    mats = _materials(spark, source)
    latest, before = M.batch_choice(mats, target)
    return M.material_diff(mats, latest["batch_id"], baseline or before["batch_id"])


def material_diff_previous(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    mats = _materials(spark, source)
    latest, _ = M.batch_choice(mats, target)
    return M.material_diff_previous(mats, latest["batch_id"], latest["upload_time"])


def material_timeline(spark: SparkSession, source: str) -> DataFrame:
    return M.material_timeline(_materials(spark, source))


def search_materials(spark: SparkSession, source: str, keywords: str | None = None, target: str | None = None) -> DataFrame:
    return M.search_materials(material_diff_previous(spark, source, target), keywords)


def material_trends(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    return M.material_trends(material_diff_previous(spark, source, target))


def rank_materials(spark: SparkSession, source: str, target: str | None = None, by: str = "total_cost") -> DataFrame:
    return M.rank_materials(material_diff_previous(spark, source, target), by).orderBy("rank")


def material_diff_report(
    spark: SparkSession, source: str, target: str | None = None, baseline: str | None = None, keywords: str | None = None
) -> DataFrame:
    return M.material_diff_report(_materials(spark, source), target, baseline, keywords).orderBy("rank")


def material_batch_summary(spark: SparkSession, source: str) -> DataFrame:
    """Spend, return and coming and going of creatives per report batch."""
    return M.material_batch_summary(_materials(spark, source))


def creative_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    return M.creative_lifecycle(_materials(spark, source))


# --- videos ------------------------------------------------------------------


class VideoData:
    """The video pipeline's lazy stages over one input folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.inputs = Inputs(spark, source)

    @cached_property
    def parsed(self) -> DataFrame:
        return V.read_video_payloads(self.inputs.video_payloads)

    @cached_property
    def keyed(self) -> DataFrame:
        return V.key_videos(self.parsed.where("accepted"))

    @cached_property
    def conformed(self) -> DataFrame:
        return V.conform_videos(self.keyed)

    @cached_property
    def tags(self) -> DataFrame:
        return V.video_tags(self.keyed)

    @cached_property
    def library(self) -> DataFrame:
        return V.dedupe_videos(self.conformed)


def read_video_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Every record's verdict; rejected bodies are stored with their reason."""
    return VJ.store_verdicts(spark, Inputs(spark, source).video_payloads, job_warehouse(spark, source, "video-verdicts"))


def key_videos(spark: SparkSession, source: str) -> DataFrame:
    return VideoData(spark, source).keyed.select("arrival_seq", "key_text", "ukey")


def conform_videos(spark: SparkSession, source: str) -> DataFrame:
    return VideoData(spark, source).conformed


def video_tags(spark: SparkSession, source: str) -> DataFrame:
    return VideoData(spark, source).tags


def dedupe_videos(spark: SparkSession, source: str) -> DataFrame:
    return VideoData(spark, source).library


def videos_with_tags(spark: SparkSession, source: str) -> DataFrame:
    return V.tagged_library(VideoData(spark, source).keyed).select("ukey", "topics", "biz_tags")


def tag_performance(spark: SparkSession, source: str) -> DataFrame:
    """What works in the video library: videos and plays per tag."""
    return V.tag_performance(V.tagged_library(VideoData(spark, source).keyed))


def recent_videos(spark: SparkSession, source: str) -> DataFrame:
    return V.recent_videos(VideoData(spark, source).library).orderBy("rank")


def apply_receipts(spark: SparkSession, source: str) -> DataFrame:
    v = VideoData(spark, source)
    return V.apply_receipts(v.library, v.inputs.delivery_receipts)


def label_videos(spark: SparkSession, source: str) -> DataFrame:
    v = VideoData(spark, source)
    return V.label_videos(v.library, v.inputs.delivery_receipts)


def video_catalogue(spark: SparkSession, source: str) -> DataFrame:
    v = VideoData(spark, source)
    return V.video_catalogue(v.library, v.tags, v.inputs.delivery_receipts).orderBy("rank")


def sync_outbox(spark: SparkSession, source: str) -> DataFrame:
    v = VideoData(spark, source)
    return S.sync_outbox(v.inputs.sync_requests, v.inputs.delivery_receipts, v.library)


def sync_summary(spark: SparkSession, source: str) -> DataFrame:
    t = Inputs(spark, source)
    return S.sync_summary(t.sync_requests, t.delivery_receipts)


# --- jobs that store tables --------------------------------------------------


def ingest_order_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Validate, conform and store every upload; returns the stored snapshots."""
    t = Inputs(spark, source)
    return OJ.ingest_order_uploads(
        spark, t.order_uploads, t.order_export_rows, t.shop_directory, job_warehouse(spark, source, "orders")
    )


def rollback_order_batches(spark: SparkSession, source: str) -> DataFrame:
    """Store every upload in a scratch warehouse, then roll back the newest batch."""
    t = Inputs(spark, source)
    warehouse = job_warehouse(spark, source, "orders-rollback")
    OJ.process_uploads(spark, t.order_uploads, t.order_export_rows, t.shop_directory, warehouse)
    newest = OJ.stored_snapshots(spark, warehouse).agg(F.max(F.struct("stat_date", "batch_id")).alias("k")).first()["k"]
    return OJ.rollback_order_batches(spark, warehouse, [newest["batch_id"] if newest else "<none>"])


def ingest_material_reports(spark: SparkSession, source: str) -> DataFrame:
    return MJ.ingest_material_reports(
        spark, Inputs(spark, source).ad_material_rows, job_warehouse(spark, source, "materials")
    )


def rollback_material_batch(spark: SparkSession, source: str) -> DataFrame:
    """Store every report in a scratch warehouse, then roll back the newest batch."""
    rows = Inputs(spark, source).ad_material_rows
    warehouse = job_warehouse(spark, source, "materials-rollback")
    stored = MJ.ingest_material_reports(spark, rows, warehouse)
    newest = M.resolve_batches(stored).first()
    return MJ.rollback_material_batch(spark, warehouse, newest.latest_batch if newest else "<none>")


def ingest_video_payloads(spark: SparkSession, source: str) -> DataFrame:
    return VJ.ingest_video_payloads(spark, Inputs(spark, source).video_payloads, job_warehouse(spark, source, "videos"))


def deliver_outbox(spark: SparkSession, source: str) -> DataFrame:
    """Deliver every outbox video with a sender that records success without contacting anything."""
    v = VideoData(spark, source)
    outbox = SJ.outbox_with_links(v.inputs.sync_requests, v.inputs.delivery_receipts, v.library)
    return SJ.deliver_outbox(outbox, SJ.accept_all)


def sync_videos(spark: SparkSession, source: str) -> DataFrame:
    """The delivery job, with the recorded receipts standing for the sender's answers."""
    v = VideoData(spark, source)
    warehouse, receipts = job_warehouse(spark, source, "sync"), v.inputs.delivery_receipts
    # The records hold deliveries of videos that the job itself would not send; they count for their requests too.
    SJ.record_receipts(spark, receipts, warehouse)
    return SJ.sync_videos(spark, v.inputs.sync_requests, v.library, warehouse, SJ.recorded_answers(receipts))
