"""The shop's tables: their columns, required values, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = IntegerType()
FLAG = ShortType()
MONEY = DecimalType(10, 2)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's declaration. `parents` maps each foreign-key column to the table it points to."""

    name: str
    columns: dict[str, DataType]
    optional: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The identifying column, which always comes first."""
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    @property
    def schema(self) -> StructType:
        """Every field is nullable: files enforce nothing, so required values are checked, not assumed."""
        return StructType(
            [StructField(column, kind) for column, kind in self.columns.items()]
        )


SESSIONS = TableSpec(
    "website_sessions",
    {
        "website_session_id": ID,
        "created_at": TIMESTAMP,
        "user_id": ID,
        "is_repeat_session": FLAG,
        "utm_source": TEXT,
        "utm_campaign": TEXT,
        "utm_content": TEXT,
        "device_type": TEXT,
        "http_referer": TEXT,
    },
    optional=(
        "utm_source",
        "utm_campaign",
        "utm_content",
        "device_type",
        "http_referer",
    ),
)

PAGEVIEWS = TableSpec(
    "website_pageviews",
    {
        "website_pageview_id": ID,
        "created_at": TIMESTAMP,
        "website_session_id": ID,
        "pageview_url": TEXT,
    },
    parents={"website_session_id": SESSIONS.name},
)

PRODUCTS = TableSpec(
    "products", {"product_id": ID, "created_at": TIMESTAMP, "product_name": TEXT}
)

ORDERS = TableSpec(
    "shop_orders",
    {
        "order_id": ID,
        "created_at": TIMESTAMP,
        "website_session_id": ID,
        "user_id": ID,
        "primary_product_id": ID,
        "items_purchased": COUNT,
        "price_usd": MONEY,
        "cogs_usd": MONEY,
    },
    parents={"website_session_id": SESSIONS.name, "primary_product_id": PRODUCTS.name},
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_item_id": ID,
        "created_at": TIMESTAMP,
        "order_id": ID,
        "product_id": ID,
        "is_primary_item": FLAG,
        "price_usd": MONEY,
        "cogs_usd": MONEY,
    },
    parents={"order_id": ORDERS.name, "product_id": PRODUCTS.name},
)

REFUNDS = TableSpec(
    "order_item_refunds",
    {
        "order_item_refund_id": ID,
        "created_at": TIMESTAMP,
        "order_item_id": ID,
        "order_id": ID,
        "refund_amount_usd": MONEY,
    },
    parents={"order_item_id": ORDER_ITEMS.name, "order_id": ORDERS.name},
)

FUNNEL_STEPS = TableSpec(
    "funnel_steps", {"step_number": COUNT, "step_name": TEXT, "url_pattern": TEXT}
)

ORDER_CHANGES = TableSpec(
    "order_changes",
    {"change_id": ID, "changed_at": TIMESTAMP, "change_type": TEXT, **ORDERS.columns},
    optional=tuple(column for column in ORDERS.columns if column != ORDERS.key),
)

EXPORT_LINES = TableSpec(
    "export_lines",
    {
        "line_id": ID,
        "table_name": TEXT,
        "file_name": TEXT,
        "line_number": ID,
        "line_text": TEXT,
    },
)

MARKETING_SPEND = TableSpec(
    "marketing_spend",
    {
        "spend_id": ID,
        "spend_date": DateType(),
        "utm_source": TEXT,
        "utm_campaign": TEXT,
        "amount_usd": MONEY,
    },
    optional=("utm_campaign",),
)

# The six tables of the operational database, parents before their children.
SOURCE_TABLES = {
    table.name: table
    for table in (SESSIONS, PAGEVIEWS, PRODUCTS, ORDERS, ORDER_ITEMS, REFUNDS)
}

TABLES = SOURCE_TABLES | {
    table.name: table
    for table in (FUNNEL_STEPS, ORDER_CHANGES, EXPORT_LINES, MARKETING_SPEND)
}
