"""Column groups and table schemas.

A *key* is a delivery date, a project and an ad slot; it is *complete* if all three are non-null.
A *placement* is a project and a slot. Any input may contain duplicates of either. Where row order
matters it is stored in a ``seq`` column, and *first* means lowest ``seq``.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = ("dt", "project_id", "slot_id")
PLACEMENT_KEY = ("project_id", "slot_id")
LABEL_COLUMNS = ("media_type", "resource_attr")
COST_COLUMNS = ("planned_cost", "actual_cost")
ESTIMATE_COLUMNS = ("est_impressions", "est_clicks")
# Measured by the advertiser's own tracking.
METRIC_COLUMNS = ("impressions", "clicks")
# Measured by the agency and by the publisher.
THIRD_PARTY_COUNT_COLUMNS = (
    "agency_impressions",
    "agency_clicks",
    "media_impressions",
    "media_clicks",
)
# Columns that a restatement overwrites together.
PRICING_COLUMNS = (*COST_COLUMNS, *ESTIMATE_COLUMNS)
# Booking terms that a schedule row defines for its key.
TERM_COLUMNS = (*LABEL_COLUMNS, *PRICING_COLUMNS)
# Delivery columns populated from the schedule, in history schema order.
ATTRIBUTE_COLUMNS = ("media_type", "device_type", "resource_attr", *PRICING_COLUMNS)

MONEY_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(28, 2)

_COLUMN_TYPES = {
    **dict.fromkeys(("dt", "stat_dt", "push_dt"), DateType()),
    **dict.fromkeys(("seq", "line_no", "row_no", "col_no"), LongType()),
    **dict.fromkeys(
        (*PLACEMENT_KEY, *METRIC_COLUMNS, *THIRD_PARTY_COUNT_COLUMNS), LongType()
    ),
    **dict.fromkeys(COST_COLUMNS, MONEY_TYPE),
    "status": DecimalType(9, 4),
    "received_at": TimestampNTZType(),
}


def _build_schema(*names: str, doubles: tuple[str, ...] = ()) -> StructType:
    types = _COLUMN_TYPES | dict.fromkeys(doubles, DoubleType())
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


HISTORY = _build_schema(
    *KEY,
    *ATTRIBUTE_COLUMNS,
    *METRIC_COLUMNS,
    *THIRD_PARTY_COUNT_COLUMNS,
    "stat_dt",
    doubles=ESTIMATE_COLUMNS
)
FEED = _build_schema("seq", "push_dt", *KEY, *METRIC_COLUMNS)
# Planners enter estimates manually, so schedules and adjustments store them as strings.
SCHEDULE = _build_schema("seq", *KEY, *TERM_COLUMNS, "remark")
ADJUSTMENTS = _build_schema("seq", *KEY, *PRICING_COLUMNS, "remark")
THIRD_PARTY = _build_schema(*KEY, *THIRD_PARTY_COUNT_COLUMNS, "received_at")
PROJECTS = _build_schema("project_id", "project_name", "stop_mark", "status")
RENAME_MAP = _build_schema("row_no", "source_name", "export_name")
EXPORT_COLUMNS = _build_schema("col_no", "export_name")
LINES = _build_schema("file_path", "line_no", "line_text")

# Column headers in the CSV files that the team exchanges.
HEADERS = {
    "dt": "日期",
    "project_id": "项目ID",
    "slot_id": "广告位ID",
    "media_type": "媒体类型",
    "device_type": "设备类型",
    "resource_attr": "资源属性",
    "planned_cost": "排期费用",
    "actual_cost": "实际费用",
    "est_impressions": "预估曝光",
    "est_clicks": "预估点击",
    "impressions": "曝光",
    "clicks": "点击",
    "agency_impressions": "代理曝光",
    "agency_clicks": "代理点击",
    "media_impressions": "媒体曝光",
    "media_clicks": "媒体点击",
    "stat_dt": "统计日期",
    "remark": "备注",
}
# The delivery feed uses different headers for its two id columns.
FEED_HEADERS = HEADERS | {"project_id": "项目id", "slot_id": "资源位id"}
