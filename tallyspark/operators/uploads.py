"""Upload manifests: header audit, time-column gate, column binding and batch choice.

Everything here works per upload (a manifest row), so the per-upload tables
stay as small as the manifest; the only pass over export lines is the
time-column count, which aggregates map-side before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import COMMON_ROLE_NAMES, DEFAULT_ALIAS_SHOP, DEFAULT_PROFILES, ROLE_ORDER, OrderProfiles
from ..functions.text import clean_headers, scrub, strip_ws



def _lookup(mapping: dict, key: Column, value_type: str = "string") -> Column:
    """A literal dict as a map column, looked up without failing on a miss."""
    if not mapping:
        return F.lit(None).cast(value_type)
    pairs = []
    for k, v in mapping.items():
        pairs.append(F.lit(k))
        pairs.append(F.array(*[F.lit(x) for x in v]) if isinstance(v, list) else F.lit(v))
    return F.try_element_at(F.create_map(*pairs), key)


def _platform_expr(platform: Column, per_platform: dict, default: Column) -> Column:
    """CASE platform WHEN p THEN per_platform[p] ... ELSE default."""
    expr = None
    for p, value in per_platform.items():
        expr = F.when(platform == p, value) if expr is None else expr.when(platform == p, value)
    return default if expr is None else expr.otherwise(default)


def _audit(uploads: DataFrame, profiles: OrderProfiles) -> DataFrame:
    platform = strip_ws(F.col("platform"))
    known = platform.isin(list(profiles.required))
    required = _lookup(profiles.required, platform, "array<string>")
    audited = uploads.select(
        "upload_id",
        "batch_id",
        platform.alias("platform"),
        clean_headers(F.col("header")).alias("headers"),
        known.alias("_known"),
        required.alias("_required"),
        strip_ws(F.col("shop_name")).alias("shop_name"),
        "measured_at",
    )
    missing = F.when(
        F.col("_known"), F.filter(F.col("_required"), lambda r: ~F.array_contains(F.col("headers"), r))
    ).otherwise(F.array().cast("array<string>"))
    return (
        audited.withColumn("missing", missing)
        .withColumn("accepted", F.col("_known") & (F.size("missing") == 0))
        .withColumn(
            "reason",
            F.when(~F.col("_known"), F.lit("unknown_platform"))
            .when(F.size("missing") > 0, F.lit("missing_columns"))
            .otherwise(F.lit(None).cast("string")),
        )
        .drop("_required")
    )


def validate_exports(uploads: DataFrame, profiles: OrderProfiles = DEFAULT_PROFILES) -> DataFrame:
    """Audit every upload's form platform and cleaned header.

    Returns upload_id, batch_id, platform, headers, missing, accepted, reason.
    A platform is known only when it equals a profile name exactly after
    stripping; missing lists the absent required headers in profile order.
    """
    return _audit(uploads, profiles).select(
        "upload_id", "batch_id", "platform", "headers", "missing", "accepted", "reason"
    )


def _time_header(platform: Column, profiles: OrderProfiles) -> Column:
    return _lookup({p: names[1] for p, names in profiles.required.items()}, platform)


def upload_profile(uploads: DataFrame, profiles: OrderProfiles = DEFAULT_PROFILES) -> DataFrame:
    """Per upload, in one pass over the manifest: the audit, the time-column
    position and the bound position of every role (pos_<role>, 1-based)."""
    v = _audit(uploads, profiles)
    v = v.withColumn(
        "time_pos",
        F.when(
            F.col("accepted"),
            F.array_position("headers", _time_header(F.col("platform"), profiles)).cast("int"),
        ),
    ).withColumn("canon", _canonical_headers(F.col("platform"), F.col("headers"), profiles))
    roles = [
        F.when(
            F.col("accepted"),
            _bind(F.col("canon"), _role_name(role, F.col("platform"), profiles), profiles.exclusions.get(role, [])),
        ).alias(f"pos_{role}")
        for role in ROLE_ORDER
    ]
    return v.select("*", *roles)


def _time_counts(profile: DataFrame, rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines and non-blank time cells per accepted upload that has lines."""
    accepted = profile.where("accepted").select("upload_id", "time_pos")
    time_cell = scrub(F.get(F.col("cells"), F.col("time_pos") - 1))
    return (
        rows.select("upload_id", "cells")
        .join(accepted, "upload_id")
        .groupBy("upload_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(time_cell != "").alias("_non_blank"),
        )
    )


def gated_uploads(
    uploads: DataFrame, rows: DataFrame, profiles: OrderProfiles = DEFAULT_PROFILES
) -> DataFrame:
    """The upload profile with rows, non_blank and time_ok (null unless accepted),
    usable, and chosen: whether it is its batch's first usable upload."""
    profile = upload_profile(uploads, profiles)
    gated = profile.join(_time_counts(profile, rows, uploads), "upload_id", "left")
    rows_c = F.when(F.col("accepted"), F.coalesce("_rows", F.lit(0))).cast("bigint")
    non_blank = F.when(F.col("accepted"), F.coalesce("_non_blank", F.lit(0))).cast("bigint")
    gated = gated.withColumn("rows", rows_c).withColumn("non_blank", non_blank)
    gated = gated.withColumn("time_ok", F.when(F.col("accepted"), F.col("non_blank") > 0))
    usable = F.col("accepted") & F.coalesce(F.col("time_ok"), F.lit(False))
    # A batch has a handful of uploads (the original and its replays), so this
    # window is bounded by the replays of one file.
    first_usable = F.min(F.when(usable, F.col("upload_id"))).over(Window.partitionBy("batch_id"))
    return gated.withColumn("usable", usable).withColumn(
        "chosen", usable & (F.col("upload_id") == first_usable)
    )


def check_time_column(
    uploads: DataFrame, rows: DataFrame, profiles: OrderProfiles = DEFAULT_PROFILES
) -> DataFrame:
    """Per accepted upload: lines, lines with a non-blank order time, and the verdict.

    A header-only upload has 0 lines and fails; so does one whose time column
    is wholly empty. '-' or 'nan' count as present here. The line count is a
    map-side-combined aggregate, so a huge upload costs one partial row per task.
    """
    profile = upload_profile(uploads, profiles)
    counted = profile.where("accepted").join(_time_counts(profile, rows, uploads), "upload_id", "left")
    return counted.select(
        "upload_id",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("_non_blank", F.lit(0)).cast("bigint").alias("non_blank"),
    ).withColumn("accepted", F.col("non_blank") > 0)


def order_upload_audit(
    uploads: DataFrame, rows: DataFrame, profiles: OrderProfiles = DEFAULT_PROFILES
) -> DataFrame:
    """One verdict per upload: accepted, replay, or the first failing reason."""
    g = gated_uploads(uploads, rows, profiles)
    status = (
        F.when(~F.col("accepted"), F.col("reason"))
        .when(~F.col("time_ok"), F.lit("empty_time_column"))
        .when(~F.col("chosen"), F.lit("replay"))
        .otherwise(F.lit("accepted"))
    )
    return g.select("upload_id", "batch_id", status.alias("status"), "missing", "rows", "non_blank")


def harmonize_headers(uploads: DataFrame, profiles: OrderProfiles = DEFAULT_PROFILES) -> DataFrame:
    """One row per header position of every upload with a known platform."""
    v = _audit(uploads, profiles).where("_known")
    exploded = v.select("upload_id", "platform", F.posexplode("headers").alias("p", "header"))
    return exploded.select(
        "upload_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        "header",
        F.coalesce(_rename(F.col("platform"), F.col("header"), profiles), F.col("header")).alias("canonical"),
    )


def _rename(platform: Column, header: Column, profiles: OrderProfiles) -> Column:
    per_platform = {p: _lookup(m, header) for p, m in profiles.renames.items() if m}
    return _platform_expr(platform, per_platform, F.lit(None).cast("string"))


def _canonical_headers(platform: Column, headers: Column, profiles: OrderProfiles) -> Column:
    return F.transform(headers, lambda h: F.coalesce(_rename(platform, h, profiles), h))


def _role_name(role: str, platform: Column, profiles: OrderProfiles) -> Column:
    if role in ("order_id", "order_time"):
        idx = 0 if role == "order_id" else 1
        return _lookup({p: names[idx] for p, names in profiles.required.items()}, platform)
    return F.lit(COMMON_ROLE_NAMES[role])


def _bind(canon: Column, name: Column, excluded: list) -> Column:
    """First position equal to name, else first containing it, never an excluded header."""
    exact = F.array_position(canon, name).cast("int")
    contains = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(canon), F.lit(1))),
        lambda i: F.coalesce(
            F.try_element_at(canon, i).contains(name)
            & (~F.try_element_at(canon, i).isin(excluded) if excluded else F.lit(True)),
            F.lit(False),
        ),
    )
    return F.when(exact > 0, exact).otherwise(F.try_element_at(contains, F.lit(1)))


def resolve_columns(uploads: DataFrame, profiles: OrderProfiles = DEFAULT_PROFILES) -> DataFrame:
    """Long form of the role binding: upload_id, role, bound_pos, bound_header."""
    b = upload_profile(uploads, profiles).where("accepted")
    entries = F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.col(f"pos_{role}").alias("bound_pos"))
            for role in ROLE_ORDER
        ]
    )
    return b.select("upload_id", "canon", F.inline(entries)).select(
        "upload_id",
        "role",
        F.col("bound_pos").cast("int").alias("bound_pos"),
        F.try_element_at(F.col("canon"), F.col("bound_pos")).alias("bound_header"),
    )


def batch_plan(
    uploads: DataFrame,
    rows: DataFrame,
    shops: DataFrame,
    alias_shop: str = DEFAULT_ALIAS_SHOP,
    profiles: OrderProfiles = DEFAULT_PROFILES,
) -> DataFrame:
    """One row per usable batch, from its smallest usable upload: shop rules,
    measured time and the bound role positions."""
    plan = plan_batches(gated_uploads(uploads, rows, profiles).where("chosen"), shops, alias_shop, profiles)
    return plan


def plan_batches(
    chosen: DataFrame,
    shops: DataFrame,
    alias_shop: str = DEFAULT_ALIAS_SHOP,
    profiles: OrderProfiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Attach shop rules to chosen upload profiles (one per batch)."""
    directory = shops.select(
        F.col("platform").alias("dir_platform"),
        F.col("shop_name").alias("dir_shop_name"),
        F.col("shop_id").cast("bigint").alias("shop_id"),
    )
    # The shop directory is a fixed dimension (one row per shop, it does not
    # grow with the order data), so it is broadcast; unknown shops are kept.
    with_shop = chosen.join(
        F.broadcast(directory),
        (chosen.platform == directory.dir_platform) & (chosen.shop_name == directory.dir_shop_name),
        "left",
    )
    return with_shop.select(
        "batch_id",
        "upload_id",
        "platform",
        _lookup(profiles.names, F.col("platform")).alias("platform_name"),
        "shop_name",
        "shop_id",
        ((F.col("platform") == "douyin") & (F.col("shop_name") == F.lit(alias_shop))).alias("alias_rule"),
        "measured_at",
        *[f"pos_{role}" for role in ROLE_ORDER],
    )


def attach_shop_rules(
    uploads: DataFrame,
    rows: DataFrame,
    shops: DataFrame,
    alias_shop: str = DEFAULT_ALIAS_SHOP,
    profiles: OrderProfiles = DEFAULT_PROFILES,
) -> DataFrame:
    """One row per usable batch, taken from its smallest usable upload.

    Adds the platform display name, the directory shop id (null for shops the
    directory lacks, which are kept) and whether the SKU alias rule applies.
    """
    return batch_plan(uploads, rows, shops, alias_shop, profiles).select(
        "batch_id", "upload_id", "platform", "platform_name", "shop_name", "shop_id", "alias_rule"
    )
