"""Pushed video records: parsing, keys, typed fields, tags and the first-wins library.

Parsing is Spark's JSON reader (single quotes allowed, numbers kept as their
JSON text); every field is a built-in expression. The library keeps the first
arrival per key through an aggregate, so a clip pushed thousands of times is
combined map-side instead of piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    DEFAULT_RECENT_K,
    DEFAULT_SHORT_HOST,
    LOCAL_VIDEO,
    PROFILE_VIDEO,
    PUBLISH_LABEL,
    SYNCED_LABEL,
    UNSYNCED_LABEL,
)
from ..functions.text import WHITESPACE_CLASS, strip_ws
from ..session import shared_dir
from .ranking import exact_median, global_row_number

WORD = r"[\p{L}\p{N}_]"
TOPIC = "#(" + WORD + "+)"
WAN = "万"
YI = "亿"
BIZ_SPLIT = "[、" + WHITESPACE_CLASS + "]+"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

LIBRARY_COLUMNS = [
    "ukey",
    "first_arrival_seq",
    "video_source",
    "title",
    "play_count",
    "digg_count",
    "comment_count",
    "share_count",
    "collect_count",
    "share_url",
    "publish_time",
]
COUNT_NAMES = ["digg_count", "comment_count", "share_count", "collect_count"]


# Up to the next bare number of a JSON text, strings skipped whole; then the number.
BARE_NUMBER = (
    r"""\G((?:[^"'0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')*+)"""
    r"""(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,\]}])"""
)


def read_video_payloads(payloads: DataFrame, keep_body: bool = False) -> DataFrame:
    """Accept or reject each pushed body, keeping its items as text.

    Accepted: a JSON object (single-quoted strings allowed) whose raw_data is
    a list of at least five items. Rejects carry 'bad_json', 'no_raw_data' or
    'too_few_items'.
    """
    body = F.col("body")
    as_object = F.from_json(body, "map<string,string>")
    as_array = F.from_json(body, "array<string>")
    # The parser would rewrite a number such as 1.50, so bare numbers are put in quotes first.
    quoted = F.when(body.rlike(r"[\[,]\s*-?[0-9]"), F.regexp_replace(body, BARE_NUMBER, '$1"$2"')).otherwise(body)
    items = F.from_json(quoted, "raw_data array<string>").getField("raw_data")
    parsed = payloads.select(
        "arrival_seq",
        "received_at",
        "body",
        as_object.alias("_obj"),
        as_array.alias("_arr"),
        items.alias("_items"),
        # The parser stops at the end of the first value; as the only element of a list, nothing may follow it.
        F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")).alias("_values"),
    )
    reason = (
        F.when((F.col("_obj").isNull() & F.col("_arr").isNull()) | (F.coalesce("_values", F.lit(0)) != 1), F.lit("bad_json"))
        .when(F.col("_items").isNull(), F.lit("no_raw_data"))
        .when(F.size("_items") < 5, F.lit("too_few_items"))
        .otherwise(F.lit(None).cast("string"))
    )
    return parsed.select(
        "arrival_seq",
        "received_at",
        reason.isNull().alias("accepted"),
        F.when(reason.isNull(), F.col("_items")).alias("items"),
        reason.alias("reason"),
        *(["body"] if keep_body else []),
    )


def _item(n: int) -> Column:
    return F.get(F.col("items"), n - 1)


def key_videos(accepted: DataFrame, short_host: str = DEFAULT_SHORT_HOST) -> DataFrame:
    """Key text (the link, else all items joined) and ukey (short-link id, else MD5)."""
    link = _item(4)
    key_text = F.when(link.isNotNull() & (link != ""), link).otherwise(F.array_join(F.col("items"), "", "None"))
    pattern = _java_quote(short_host)
    short_id = F.regexp_extract(F.col("key_text"), pattern + "/(" + WORD + "+)/", 1)
    return accepted.select("arrival_seq", "items", key_text.alias("key_text")).withColumn(
        "ukey", F.when(short_id != "", short_id).otherwise(F.md5(F.col("key_text")))
    )


def _java_quote(text: str) -> str:
    """Quote a literal for a Java regex."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def play_count(text: Column) -> Column:
    """Plays as an exact whole number: commas dropped, 万 is ten thousand, 亿 or junk is 0."""
    s = F.regexp_replace(strip_ws(F.coalesce(text, F.lit(""))), ",", "")
    head = F.when(s.contains(WAN), strip_ws(F.substring_index(s, WAN, 1))).otherwise(s)
    scale = F.when(s.contains(WAN), F.lit(10000)).otherwise(F.lit(1))
    # Digits past the scale are cut from the text: a decimal type would round them first.
    sign = F.when(head.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    units = F.regexp_extract(head, r"^[+-]?([0-9]*)", 1)
    shifted = F.substr(F.rpad(F.regexp_extract(head, r"\.([0-9]*)", 1), 4, "0"), F.lit(1), F.lit(4))
    digits = F.when(scale == 1, F.concat(F.lit("0"), units)).otherwise(F.concat(units, shifted))
    whole = F.when(head.rlike(DECIMAL_TEXT), digits.try_cast("bigint") * sign)
    return F.when(s.contains(YI), F.lit(0)).otherwise(F.coalesce(whole, F.lit(0))).cast("bigint")


def _stat_lines(text: Column) -> Column:
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), strip_ws)
    return F.filter(lines, lambda line: line != "")


def conform_videos(keyed: DataFrame) -> DataFrame:
    """Typed video fields from the five items of each accepted record."""
    lines = _stat_lines(_item(3))
    is_profile = (F.size(lines) > 0) & F.forall(lines, lambda line: line.rlike("^[0-9]+$"))
    counts = [
        F.when(is_profile, F.coalesce(F.try_element_at(lines, F.lit(i + 1)).try_cast("bigint"), F.lit(0)).cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
        .alias(name)
        for i, name in enumerate(COUNT_NAMES)
    ]
    return keyed.select(
        "arrival_seq",
        "ukey",
        F.when(is_profile, PROFILE_VIDEO).otherwise(LOCAL_VIDEO).alias("video_source"),
        strip_ws(F.substring_index(F.coalesce(_item(1), F.lit("")), "#", 1)).alias("title"),
        play_count(_item(2)).alias("play_count"),
        *counts,
        _item(4).alias("share_url"),
        strip_ws(F.replace(F.coalesce(_item(5), F.lit("")), F.lit(PUBLISH_LABEL), F.lit(""))).alias("publish_time"),
    )


def _tag_lists() -> tuple[Column, Column]:
    """Topic hashtags (all records) and business tags (local videos) of a record's items."""
    lines = _stat_lines(_item(3))
    is_profile = (F.size(lines) > 0) & F.forall(lines, lambda line: line.rlike("^[0-9]+$"))
    topics = F.regexp_extract_all(F.coalesce(_item(1), F.lit("")), F.lit(TOPIC), 1)
    biz = F.when(
        ~is_profile,
        F.filter(F.split(F.coalesce(_item(3), F.lit("")), BIZ_SPLIT), lambda t: t != ""),
    ).otherwise(F.array().cast("array<string>"))
    return topics, biz


def video_tags(keyed: DataFrame) -> DataFrame:
    """Topic hashtags (all records) and business tags (local videos), in order, repeats kept."""
    topics, biz = _tag_lists()
    tagged = keyed.select(
        "arrival_seq",
        "ukey",
        F.array(
            F.struct(F.lit("TOPIC").alias("attr_type"), topics.alias("values")),
            F.struct(F.lit("BIZ").alias("attr_type"), biz.alias("values")),
        ).alias("_groups"),
    )
    groups = tagged.select("arrival_seq", "ukey", F.inline("_groups"))
    return groups.select(
        "arrival_seq", "ukey", "attr_type", F.posexplode("values").alias("_p", "attr_value")
    ).select("arrival_seq", "ukey", "attr_type", (F.col("_p") + 1).cast("int").alias("pos"), "attr_value")


def tagged_library(keyed: DataFrame) -> DataFrame:
    """Every video with the tag lists of its first arrival, in one pass: ``ukey, topics, biz_tags, most_plays``.

    ``most_plays`` is the greatest play count over all arrivals of the video.
    """
    topics, biz = _tag_lists()
    first = F.min(F.struct("arrival_seq", topics.alias("topics"), biz.alias("biz_tags"))).alias("_f")
    videos = keyed.groupBy("ukey").agg(first, F.max(play_count(_item(2))).alias("most_plays"))
    return videos.select("ukey", "_f.topics", "_f.biz_tags", "most_plays")


def tag_performance(tagged: DataFrame) -> DataFrame:
    """How many videos carry each topic and business tag, and how many plays they reach.

    A tag counts once for a video, with the video's ``most_plays``. Ranks count
    within topics and within business tags, by total plays, then by the tag.
    """
    shared_dir(tagged.sparkSession)
    lists = F.array(*[F.struct(F.lit(kind).alias("attr_type"), F.array_distinct(tags).alias("values")) for kind, tags in (("TOPIC", "topics"), ("BIZ", "biz_tags"))])
    uses = tagged.select("ukey", "most_plays", F.inline(lists)).select("ukey", "most_plays", "attr_type", F.explode("values").alias("attr_value")).checkpoint()
    keys = ["attr_type", "attr_value"]
    tags = uses.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("videos"), F.sum("most_plays").alias("total_plays"), F.min(F.struct(-F.col("most_plays"), "ukey"))["ukey"].alias("top_ukey")
    )
    tags = tags.join(exact_median(uses, keys, "most_plays").withColumnRenamed("median", "median_plays"), keys)
    ranked = global_row_number(tags, [F.col("attr_type"), F.col("total_plays").desc(), F.col("attr_value")], "_row")
    starts = ranked.groupBy("attr_type").agg(F.min("_row").alias("_first"))
    return ranked.join(starts, "attr_type").select(*keys, "videos", "total_plays", "median_plays", "top_ukey", (F.col("_row") - F.col("_first") + 1).alias("rank"))


def dedupe_videos(conformed: DataFrame) -> DataFrame:
    """First arrival per key wins; later pushes of a key change nothing."""
    rest = [c for c in LIBRARY_COLUMNS if c not in ("ukey", "first_arrival_seq")]
    first = conformed.groupBy("ukey").agg(F.min(F.struct("arrival_seq", *rest)).alias("_f"))
    return first.select(
        "ukey",
        F.col("_f.arrival_seq").alias("first_arrival_seq"),
        *[F.col(f"_f.{c}").alias(c) for c in rest],
    )


def videos_with_tags(library: DataFrame, tags: DataFrame) -> DataFrame:
    """Each library video's topic and business tags of its winning arrival, ordered by position."""
    winners = library.select("ukey", F.col("first_arrival_seq").alias("arrival_seq"))
    own = tags.join(winners, ["ukey", "arrival_seq"], "left_semi")
    nested = own.groupBy("ukey").agg(
        F.array_sort(F.collect_list(F.struct("attr_type", "pos", "attr_value"))).alias("_t")
    )

    def of_type(kind: str) -> Column:
        picked = F.filter(F.col("_t"), lambda t: t.getField("attr_type") == kind)
        return F.coalesce(F.transform(picked, lambda t: t.getField("attr_value")), F.array().cast("array<string>"))

    return library.select("ukey").join(nested, "ukey", "left").select(
        "ukey", of_type("TOPIC").alias("topics"), of_type("BIZ").alias("biz_tags")
    )


def recent_videos(library: DataFrame, k: int = DEFAULT_RECENT_K) -> DataFrame:
    """The top k videos by publish time text, plays and arrival, all descending.

    ``orderBy().limit(k)`` runs as a per-partition top-k and a merge of k rows
    per partition, so ranking the k survivors in one task is bounded by k.
    """
    order = [F.col("publish_time").desc(), F.col("play_count").desc(), F.col("first_arrival_seq").desc()]
    top = library.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "ukey", "first_arrival_seq", "video_source", "title", "play_count", "publish_time", "share_url"
    )


def apply_receipts(library: DataFrame, receipts: DataFrame) -> DataFrame:
    """synced once any delivery of the video succeeded; synced_at the earliest success."""
    ok = receipts.where(F.col("ok")).groupBy("ukey").agg(F.min("attempted_at").alias("synced_at"))
    return library.select("ukey").join(ok, "ukey", "left").select(
        "ukey", F.col("synced_at").isNotNull().alias("synced"), "synced_at"
    )


def label_videos(library: DataFrame, receipts: DataFrame) -> DataFrame:
    """Engagement text for profile videos ('-' otherwise) and the delivery label."""
    delivered = receipts.where(F.col("ok")).select("ukey").distinct().withColumn("synced", F.lit(True))
    engagement = F.when(
        F.col("video_source") == PROFILE_VIDEO,
        F.concat_ws(" / ", *[F.coalesce(F.col(c), F.lit(0)).cast("string") for c in COUNT_NAMES]),
    ).otherwise(F.lit("-"))
    return library.join(delivered, "ukey", "left").select(
        "ukey",
        engagement.alias("engagement"),
        F.when(F.coalesce(F.col("synced"), F.lit(False)), SYNCED_LABEL).otherwise(UNSYNCED_LABEL).alias("sync_label"),
    )


def video_catalogue(library: DataFrame, tags: DataFrame, receipts: DataFrame, k: int = DEFAULT_RECENT_K) -> DataFrame:
    """The newest k videos with their tag lists, engagement and sync labels.

    The top-k is taken before the tag and label lookups, which then touch at
    most k keys.
    """
    top = recent_videos(library, k)
    top_keys = library.join(top.select("ukey"), "ukey", "left_semi")
    nested = videos_with_tags(top_keys, tags)
    labels = label_videos(top_keys, receipts)
    return (
        top.join(nested, "ukey", "left")
        .join(labels, "ukey", "left")
        .select(
            "rank",
            "ukey",
            "video_source",
            "title",
            "play_count",
            "publish_time",
            "share_url",
            "topics",
            "biz_tags",
            "engagement",
            "sync_label",
        )
    )
