"""Loading the raw input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables the jobs receive.
ORDER_UPLOADS = "order_uploads"
ORDER_EXPORT_ROWS = "order_export_rows"
SHOP_DIRECTORY = "shop_directory"
AD_MATERIAL_ROWS = "ad_material_rows"
VIDEO_PAYLOADS = "video_payloads"
SYNC_REQUESTS = "sync_requests"
DELIVERY_RECEIPTS = "delivery_receipts"


# Declared schemas of the raw tables, so reading one needs no footer scan to
# infer it. A column missing from the file reads as null; material reports must
# be rejected then, so they are read with the columns they have.
SCHEMAS = {
    SHOP_DIRECTORY: "shop_id bigint, platform string, platform_name string, shop_name string, opened_on date",
    ORDER_UPLOADS: (
        "upload_id bigint, batch_id string, platform string, shop_name string, measured_at timestamp_ntz, "
        "received_at timestamp_ntz, file_name string, file_format string, header array<string>"
    ),
    ORDER_EXPORT_ROWS: "upload_id bigint, row_no int, cells array<string>",
    VIDEO_PAYLOADS: "arrival_seq bigint, received_at timestamp_ntz, body string",
    SYNC_REQUESTS: "request_id bigint, requested_at timestamp_ntz, video_keys array<string>",
    DELIVERY_RECEIPTS: (
        "receipt_id bigint, request_id bigint, ukey string, attempted_at timestamp_ntz, ok boolean, error string"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table; Parquet keeps filters and column pruning at the scan."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))


class Inputs:
    """Lazy accessors for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        self._tables: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    @property
    def order_uploads(self) -> DataFrame:
        return self._read(ORDER_UPLOADS)

    @property
    def order_export_rows(self) -> DataFrame:
        return self._read(ORDER_EXPORT_ROWS)

    @property
    def shop_directory(self) -> DataFrame:
        return self._read(SHOP_DIRECTORY)

    @property
    def ad_material_rows(self) -> DataFrame:
        return self._read(AD_MATERIAL_ROWS)

    @property
    def video_payloads(self) -> DataFrame:
        return self._read(VIDEO_PAYLOADS)

    @property
    def sync_requests(self) -> DataFrame:
        return self._read(SYNC_REQUESTS)

    @property
    def delivery_receipts(self) -> DataFrame:
        return self._read(DELIVERY_RECEIPTS)
