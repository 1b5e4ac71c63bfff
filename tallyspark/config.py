"""Business vocabulary and platform profiles.

Every constant here is a default: operators take it as a parameter, so a new
platform or a changed status list is a configuration change, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Platform code -> display name, as stored in the detail and snapshot tables.
PLATFORM_NAMES = {
    "douyin": "抖音小店",
    "channels": "视频号",
    "pinduoduo": "拼多多",
}

# Required header names per platform: order id, then order time.
REQUIRED_HEADERS = {
    "douyin": ["主订单编号", "订单提交时间"],
    "channels": ["订单号", "订单下单时间"],
    "pinduoduo": ["订单号", "订单成交时间"],
}

# Header renames onto the common (douyin) names, per platform.
HEADER_RENAMES = {
    "douyin": {},
    "channels": {
        "商品售后": "售后状态",
        "支付时间": "支付完成时间",
        "商品名称": "选购商品",
        "订单发货时间": "发货时间",
    },
    "pinduoduo": {
        "支付时间": "支付完成时间",
        "商品": "选购商品",
        "商家编码-商品维度": "商家编码",
    },
}

# Order roles in output order, with the common header name each binds to.
# order_id and order_time depend on the platform (see role_names).
ROLE_ORDER = [
    "order_id",
    "order_time",
    "pay_time",
    "ship_time",
    "order_status",
    "refund_status",
    "product_name",
    "merchant_code",
]
COMMON_ROLE_NAMES = {
    "pay_time": "支付完成时间",
    "ship_time": "发货时间",
    "order_status": "订单状态",
    "refund_status": "售后状态",
    "product_name": "选购商品",
    "merchant_code": "商家编码",
}

# Headers that a role must never bind to by substring: the promised ship time
# is not a ship time.
ROLE_EXCLUSIONS = {"ship_time": ["承诺发货时间"]}

# After-sale statuses that mean a refund is under way or done.
REFUNDING = ["退款成功", "售后成功", "退款完成", "待收退货", "待退货", "售后处理中"]
# After-sale statuses that mean there is no claim.
NO_CLAIM = ["", "-", "无", "售后关闭", "用户取消申请", "无售后或售后取消", "商家拒绝退款", "平台处理完成"]
# Order status fragments.
COMPLETED_MARK = "已完成"
UNCOMPLETED_MARKS = ["已发货", "待发货"]

# Tracked SKU codes, and the extra codes the alias shop uses for 6050.
TRACKED_SKUS = ["6050", "6301"]
SKU_ALIASES = {"6051": "6050", "6052": "6050"}
UNKNOWN_SKU = "未知"
DEFAULT_ALIAS_SHOP = "MIMO"

# Thresholds, in percent.
PRE_REFUND_LIMIT = 10.0
SETTLED_UNCOMPLETED_SHARE = 0.01
ALERT_SKU = "6050"
ALERT_ALIAS_THRESHOLD = 60.0
ALERT_DEFAULT_THRESHOLD = 45.0
PASS_LABEL = "达标"
FAIL_LABEL = "不达标"
FOLD_SEPARATOR = " 至 "

# Ad-material report columns.
MATERIAL_TEXT_COLUMNS = [
    "material_id",
    "material_name",
    "material_eval",
    "material_duration",
    "material_create_time",
    "material_source",
    "tags",
]
MATERIAL_MEASURES = ["total_cost", "basic_cost", "additional_cost", "additional_roi", "total_roi"]
# Headers of the material report files.
MATERIAL_HEADERS = {
    "material_name": "素材名称",
    "material_id": "素材ID",
    "material_eval": "素材评估",
    "material_duration": "素材时长",
    "material_create_time": "素材创建时间",
    "material_source": "素材来源",
    "tags": "标签",
    "total_cost": "整体消耗",
    "basic_cost": "基础消耗",
    "additional_cost": "追投调控消耗",
    "additional_roi": "追投调控支付ROI",
    "total_roi": "整体支付ROI",
}
MATERIAL_REQUIRED = ["material_id", "material_name"] + MATERIAL_MEASURES

# Video records.
PROFILE_VIDEO = "主页视频"
LOCAL_VIDEO = "本地视频"
PUBLISH_LABEL = "发布时间："
DEFAULT_SHORT_HOST = "v.clip.example"
SYNCED_LABEL = "已同步"
UNSYNCED_LABEL = "未同步"
DEFAULT_RECENT_K = 200


@dataclass(frozen=True)
class OrderProfiles:
    """Per-platform header rules, so a new platform is one more entry."""

    required: dict = field(default_factory=lambda: dict(REQUIRED_HEADERS))
    renames: dict = field(default_factory=lambda: dict(HEADER_RENAMES))
    names: dict = field(default_factory=lambda: dict(PLATFORM_NAMES))
    exclusions: dict = field(default_factory=lambda: dict(ROLE_EXCLUSIONS))

    def role_name(self, platform: str, role: str) -> str:
        if role == "order_id":
            return self.required[platform][0]
        if role == "order_time":
            return self.required[platform][1]
        return COMMON_ROLE_NAMES[role]


DEFAULT_PROFILES = OrderProfiles()
