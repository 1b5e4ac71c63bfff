"""Schemas of the stored tables, as DDL."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

RAW_ORDERS = (
    "row_no int, upload_id bigint, order_id string, platform string, shop_name string, sku_code string, "
    "order_status string, refund_status string, pay_time string, ship_time string, order_date_raw string, "
    "order_date date, update_at timestamp_ntz, batch_id string"
)
DAILY_SNAPSHOTS = (
    "stat_date timestamp_ntz, platform string, shop_name string, sku_code string, order_date date, "
    "paid_count bigint, pre_refund bigint, shipped_vol bigint, post_refund bigint, completed bigint, "
    "uncompleted bigint, pre_refund_rate double, post_refund_rate double, refund_rate double, batch_id string"
)
UPLOAD_AUDIT = (
    "upload_id bigint, batch_id string, status string, missing array<string>, rows bigint, non_blank bigint, "
    "file_name string, form_platform string, form_shop_name string, received_at timestamp_ntz, batch_bucket int"
)
REFUND_ALERTS = (
    "platform string, shop_name string, sku_code string, order_date date, batch_id string, total_pct double, "
    "threshold double, alerted_at timestamp_ntz, upload_id bigint, load_id string"
)
MATERIAL_REPORTS = (
    "row_no int, upload_time timestamp_ntz, original_filename string, material_id string, material_name string, "
    "material_eval string, material_duration string, material_create_time string, material_source string, "
    "tags string, total_cost double, basic_cost double, additional_cost double, additional_roi double, "
    "total_roi double, batch_id string"
)
VIDEO_LIBRARY = (
    "ukey string, first_arrival_seq bigint, video_source string, title string, play_count bigint, "
    "digg_count bigint, comment_count bigint, share_count bigint, collect_count bigint, share_url string, "
    "publish_time string, key_bucket int"
)
VIDEO_TAGS = "ukey string, arrival_seq bigint, attr_type string, pos int, attr_value string, key_bucket int"
VIDEO_REJECTS = "arrival_seq bigint, received_at timestamp_ntz, body string, reason string, load_id string"
SYNC_OUTBOX = "request_id bigint, requested_at timestamp_ntz, ukey string, status string, share_url string, load_id string"
SYNCED_VIDEOS = "ukey string, synced_at timestamp_ntz"
DELIVERY_RECEIPTS = (
    "receipt_id bigint, request_id bigint, ukey string, attempted_at timestamp_ntz, ok boolean, error string, "
    "load_id string"
)


def struct(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema
