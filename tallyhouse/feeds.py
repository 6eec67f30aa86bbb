"""Schemas of the five daily feeds: source columns, column types and business keys."""

from __future__ import annotations

from dataclasses import dataclass

FILE_NAME = "_source_file_name"
ROW_NUMBER = "_source_file_row_number"
LOADED_AT = "_loaded_at"
LINEAGE_COLUMNS = (FILE_NAME, ROW_NUMBER, LOADED_AT)


@dataclass(frozen=True)
class Field:
    """A source column. ``kind`` selects its parser; ``renamed`` is its name in the typed schema, if different."""

    source: str
    kind: str = "text"
    renamed: str | None = None

    @property
    def name(self) -> str:
        return self.renamed or self.source

    @property
    def is_free_text(self) -> bool:
        """Whether the field accepts any string."""
        return self.kind in ("text", "code", "email")


@dataclass(frozen=True)
class Feed:
    """The schema and key of one source feed.

    ``content`` lists the typed columns used for change detection, including the key. ``changed_at`` is excluded
    because a new update timestamp alone does not create a new version.
    """

    entity: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    content: tuple[str, ...]
    changed_at: str = "updated_at"

    @property
    def source_columns(self) -> list[str]:
        return [field.source for field in self.fields]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.entity}"

    @property
    def raw_schema(self) -> str:
        source_ddl = ", ".join(f"{column} string" for column in self.source_columns)
        return f"{source_ddl}, {FILE_NAME} string, {ROW_NUMBER} bigint, {LOADED_AT} timestamp"

    @property
    def recency(self) -> tuple[str, ...]:
        """Ordering columns for rows with the same key, highest priority first. The greatest value is the latest."""
        return (self.changed_at, LOADED_AT, ROW_NUMBER, FILE_NAME)

    def field(self, name: str) -> Field:
        """Look up a field by its name in the typed schema."""
        return {field.name: field for field in self.fields}[name]


CUSTOMERS = Feed(
    entity="customers",
    fields=(
        Field("customer_id"),
        Field("email", "email"),
        Field("first_name"),
        Field("last_name"),
        Field("state", "code", "state_code"),
        Field("country", "code", "country_code"),
        Field("created_at", "time"),
        Field("updated_at", "time"),
        Field("loyalty_tier"),
        Field("is_active", "flag"),
    ),
    key=("customer_id",),
    content=(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        "state_code",
        "country_code",
        "loyalty_tier",
        "is_active",
        "created_at",
    ),
)

PRODUCTS = Feed(
    entity="products",
    fields=(
        Field("product_id"),
        Field("sku", "code"),
        Field("product_name"),
        Field("category"),
        Field("brand"),
        Field("list_price", "amount"),
        Field("unit_cost", "amount"),
        Field("is_active", "flag"),
        Field("updated_at", "time"),
    ),
    key=("product_id",),
    content=(
        "product_id",
        "sku",
        "product_name",
        "category",
        "brand",
        "list_price",
        "unit_cost",
        "is_active",
    ),
)

ORDER_HEADERS = Feed(
    entity="order_headers",
    fields=(
        Field("order_id"),
        Field("customer_id"),
        Field("order_ts", "time", "ordered_at"),
        Field("status", "code", "order_status"),
        Field("currency", "code", "currency_code"),
        Field("subtotal", "amount", "subtotal_amount"),
        Field("discount", "amount", "discount_amount"),
        Field("tax", "amount", "tax_amount"),
        Field("shipping", "amount", "shipping_amount"),
        Field("total", "amount", "total_amount"),
        Field("updated_at", "time"),
        Field("source_system", "code"),
    ),
    key=("order_id",),
    content=(
        "order_id",
        "customer_id",
        "order_status",
        "currency_code",
        "source_system",
        "subtotal_amount",
        "discount_amount",
        "tax_amount",
        "shipping_amount",
        "total_amount",
        "ordered_at",
    ),
)

ORDER_LINES = Feed(
    entity="order_lines",
    fields=(
        Field("line_id", "text", "order_line_id"),
        Field("order_id"),
        Field("product_id"),
        Field("quantity", "quantity"),
        Field("unit_price", "amount"),
        Field("line_discount", "amount", "line_discount_amount"),
        Field("line_total", "amount", "line_total_amount"),
        Field("updated_at", "time"),
    ),
    key=("order_line_id",),
    content=(
        "order_line_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_discount_amount",
        "line_total_amount",
    ),
)

INVENTORY = Feed(
    entity="inventory",
    fields=(
        Field("snapshot_date", "date"),
        Field("location_id", "code"),
        Field("product_id"),
        Field("on_hand_qty", "quantity"),
        Field("reserved_qty", "quantity"),
        Field("available_qty", "quantity"),
        Field("source_updated_at", "time"),
    ),
    key=("snapshot_date", "location_id", "product_id"),
    content=(
        "snapshot_date",
        "location_id",
        "product_id",
        "on_hand_qty",
        "reserved_qty",
        "available_qty",
    ),
    changed_at="source_updated_at",
)

FEEDS = (CUSTOMERS, PRODUCTS, ORDER_HEADERS, ORDER_LINES, INVENTORY)
