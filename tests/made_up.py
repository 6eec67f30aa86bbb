"""Synthetic raw tables and uploads for the tests. All names, addresses and orders are fictitious."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    LINEAGE_COLUMNS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    Feed,
)

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FIRST_DAY = date(2025, 12, 16)
NUM_DAYS = 18


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def delivery(
    feed: Feed,
    name: str,
    loaded_at: datetime,
    records: Sequence[Mapping[str, str | None]],
) -> list[dict]:
    """Return the raw rows of one loaded file, with lineage columns. Columns missing from a record are null."""
    file_name = f"{feed.entity}/{feed.entity}_{name}.csv.gz"
    return [
        {**record, **dict(zip(LINEAGE_COLUMNS, (file_name, row_number, loaded_at)))}
        for row_number, record in enumerate(records, 1)
    ]


def raw_table(feed: Feed, rows: Sequence[dict]) -> pa.Table:
    lineage_fields = zip(LINEAGE_COLUMNS, (pa.string(), pa.int64(), TIMESTAMP_TYPE))
    schema = pa.schema(
        [*((name, pa.string()) for name in feed.source_columns), *lineage_fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def build_upload_table(uploads: Sequence[tuple[str, str, str]]) -> pa.Table:
    """Convert (file name, upload time, text) tuples into a shuffled table with one row per line."""
    lines = [
        {
            "file_name": file_name,
            "uploaded_at": at(uploaded_at),
            "line_number": line_number,
            "line_text": line,
        }
        for file_name, uploaded_at, text in uploads
        for line_number, line in enumerate(text.split("\n"), 1)
    ]
    random.Random(0).shuffle(lines)
    columns = {
        "file_name": pa.string(),
        "uploaded_at": TIMESTAMP_TYPE,
        "line_number": pa.int64(),
        "line_text": pa.string(),
    }
    return pa.Table.from_pylist(lines, pa.schema(columns))


def write_tables(
    data_dir: Path,
    rows_by_feed: Mapping[Feed, Sequence[dict]],
    uploads: Sequence[tuple[str, str, str]] = (),
) -> str:
    data_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        pq.write_table(
            raw_table(feed, rows_by_feed.get(feed, [])),
            data_dir / f"{feed.raw_table}.parquet",
        )
    pq.write_table(build_upload_table(uploads), data_dir / "delivery_lines.parquet")
    return str(data_dir)


def generate_messy_rows(seed: int) -> dict[Feed, list[dict]]:
    """Generate 18 days of late, duplicate, split and undated deliveries, with tied and out-of-order timestamps."""
    rng = random.Random(seed)

    def maybe_corrupt(clean_value: str, *dirty_values: str) -> str | None:
        if rng.random() < 0.88:
            return clean_value
        return rng.choice([None, "", "  ", f" {clean_value} ", *dirty_values])

    def random_timestamp(day: date, max_days_back: int = 4) -> str | None:
        event_date = day - timedelta(rng.randint(0, max_days_back))
        timestamp = f"{event_date}T{rng.choice(['00:00:00', '12:00:00', '23:59:59'])}"
        zone_suffix = rng.choice(["Z", "Z", "", "+05:30", "-08:00", ".25Z"])
        return maybe_corrupt(
            timestamp + zone_suffix,
            "soon",
            "2025-02-30T00:00:00Z",
            "1970-01-01",
            "2025-03-09 02:30:00",
        )

    def random_amount() -> str | None:
        clean_value = rng.choice(["0.00", "9.50", "10", "19.00", "100.005", "-0.5"])
        return maybe_corrupt(clean_value, "$1", "1e1", "99999999999", "NaN")

    def random_quantity() -> str | None:
        return maybe_corrupt(
            rng.choice(["1", "1", "2", "0", "-1", "1.5", "25"]), "two", "1e30"
        )

    def random_id(prefix: str, max_id: int) -> str | None:
        return maybe_corrupt(
            f"{prefix}{rng.randint(1, max_id)}",
            "UNKNOWN",
            f"{prefix.lower()}1",
            f"{prefix}1~1",
        )

    def random_flag() -> str | None:
        return maybe_corrupt(rng.choice(["TRUE", "y", "off"]), "maybe")

    def make_customer(day: date) -> dict:
        return {
            "email": maybe_corrupt(f"Box{rng.randint(1, 45)}@example.test"),
            "first_name": maybe_corrupt(rng.choice(["Åsa", "Bo||", "<null>"])),
            "last_name": maybe_corrupt(rng.choice(["Test", "||Test"])),
            "state": maybe_corrupt(rng.choice(["wa", "CA", "ré"])),
            "country": maybe_corrupt("us"),
            "created_at": random_timestamp(day, 12),
            "loyalty_tier": maybe_corrupt(
                rng.choice(["Bronze", "Silver", "Gold"]), "gold"
            ),
            "is_active": random_flag(),
        }

    def make_product(day: date) -> dict:
        return {
            "sku": maybe_corrupt("sk-1"),
            "product_name": maybe_corrupt(rng.choice(["Mug", 'Pan, 12"\nwide'])),
            "category": maybe_corrupt(rng.choice(["Cook", "Bath"])),
            "brand": maybe_corrupt(rng.choice(["Ox", "ox", "Unknown"])),
            "list_price": random_amount(),
            "unit_cost": random_amount(),
            "is_active": random_flag(),
        }

    attributes_by_id: dict[str, dict] = {}

    def make_snapshot(
        day: date, key_column: str, prefix: str, max_id: int, make_attributes
    ) -> list[dict]:
        records = []
        num_entities = min(max_id, max_id // 2 + (day - FIRST_DAY).days)
        for entity_id in [
            f"{prefix}{number}" for number in range(1, num_entities + 1)
        ] + [random_id(prefix, max_id)]:
            if entity_id not in attributes_by_id or rng.random() < 0.12:
                attributes_by_id[entity_id] = {
                    **make_attributes(day),
                    "updated_at": random_timestamp(day),
                }
            if rng.random() < 0.85:
                records.append({key_column: entity_id, **attributes_by_id[entity_id]})
        return records + [
            {
                key_column: random_id(prefix, 3),
                **make_attributes(day),
                "updated_at": random_timestamp(day),
            }
        ]

    def make_order_header(day: date) -> dict:
        return {
            "order_id": random_id("O", 20 + 4 * (day - FIRST_DAY).days),
            "customer_id": random_id("C", 26),
            "order_ts": random_timestamp(day),
            "status": maybe_corrupt(rng.choice(["PAID", "paid", "CANCELLED"]), "held"),
            "currency": maybe_corrupt("usd", "CAD"),
            **{
                name: random_amount()
                for name in ("subtotal", "discount", "tax", "shipping", "total")
            },
            "updated_at": random_timestamp(day),
            "source_system": maybe_corrupt(rng.choice(["web", "app"])),
        }

    def make_order_line(day: date) -> dict:
        return {
            "line_id": random_id("L", 40 + 9 * (day - FIRST_DAY).days),
            "order_id": random_id("O", 24 + 4 * (day - FIRST_DAY).days),
            "product_id": random_id("P", 18),
            "quantity": random_quantity(),
            **{
                name: random_amount()
                for name in ("unit_price", "line_discount", "line_total")
            },
            "updated_at": random_timestamp(day),
        }

    def make_inventory_record(day: date) -> dict:
        return {
            "snapshot_date": maybe_corrupt(
                str(day - timedelta(rng.choice([0, 0, 0, 1, 6]))),
                "2025-13-01",
                "2019-05-05",
            ),
            "location_id": maybe_corrupt(
                rng.choice(["east", "EAST", "West", f"new{day.day // 9}"]), "EAST~P1"
            ),
            "product_id": random_id("P", 18),
            **{
                name: random_quantity()
                for name in ("on_hand_qty", "reserved_qty", "available_qty")
            },
            "source_updated_at": random_timestamp(day),
        }

    generators_by_feed = {
        CUSTOMERS: lambda day: make_snapshot(
            day, "customer_id", "C", 24, make_customer
        ),
        PRODUCTS: lambda day: make_snapshot(day, "product_id", "P", 16, make_product),
        ORDER_HEADERS: lambda day: [make_order_header(day) for _ in range(9)],
        ORDER_LINES: lambda day: [make_order_line(day) for _ in range(18)],
        INVENTORY: lambda day: [make_inventory_record(day) for _ in range(24)],
    }
    rows_by_feed: dict[Feed, list[dict]] = {feed: [] for feed in FEEDS}
    for feed, generate_records in generators_by_feed.items():
        for day in (FIRST_DAY + timedelta(offset) for offset in range(NUM_DAYS)):
            if rng.random() < 0.08:
                continue
            records = generate_records(day)
            records.append(rng.choice(records))
            split_index = rng.choice([len(records), len(records) // 2])
            for suffix, batch in (
                ("a", records[:split_index]),
                ("b", records[split_index:]),
            ):
                loaded_at = at(
                    f"{day + timedelta(rng.choice([1, 1, 1, 1, 3, 9]))}T02:0{rng.randint(0, 1)}:00"
                )
                rows_by_feed[feed] += delivery(
                    feed, f"{day}_{suffix}", loaded_at, batch
                )
                if rng.random() < 0.1:
                    name = rng.choice([f"{day}_{suffix}", f"{day}_{suffix}_again"])
                    rows_by_feed[feed] += delivery(
                        feed, name, loaded_at + timedelta(days=5), batch
                    )
        for name, load_date in (
            ("by_hand", "2025-12-19"),
            ("2025-02-30", "2025-12-30"),
        ):
            rows_by_feed[feed] += delivery(
                feed,
                name,
                at(f"{load_date}T09:00:00"),
                generate_records(FIRST_DAY + timedelta(5))[-3:],
            )
        rng.shuffle(rows_by_feed[feed])
    return rows_by_feed


MESSY_UPLOADS = [
    (
        "customers_2026-01-20.csv",
        "2026-01-06T01:00:00",
        "EMAIL,customer_id,shoe_size\nnew@example.test,C25,44\n,C1",
    ),
    ("customers_2026-01-20.csv", "2026-01-07T01:00:00", "customer_id\nC99"),
    ("customers_2025-12-17_a.csv", "2026-01-06T01:00:00", "customer_id\nC98"),
    (
        "products_2026-01-20.csv",
        "2026-01-07T00:00:00",
        'product_id,product_name,unit_cost\nP17,"Two\n\nlines",3\nP1,Mug,4',
    ),
    (
        "order_headers_2026-01-20.csv",
        "2026-01-06T02:00:00",
        "order_id,customer_id,order_ts,status,updated_at\r\n"
        "O1,C25,2026-01-19T10:00:00Z,CANCELLED,2026-01-20T00:00:00Z\r\n"
        "O500,C2,2026-01-19T11:00:00Z,PAID,2026-01-20T00:00:00Z\r",
    ),
    (
        "order_lines_2026-01-20 (1)+ü.csv",
        "2026-01-08T02:00:00",
        "line_id,order_id,product_id,quantity,unit_price,line_discount,line_total,updated_at\n\n"
        "L900,O500,P17,2,5.00,0,10.00,2026-01-20T00:00:00Z\nL1,O500,P1,1,7.00,,7.00,2026-01-20T00:00:00Z,surplus",
    ),
    (
        "inventory_2026-01-20.csv",
        "2026-01-08T02:00:00",
        "snapshot_date,location_id,product_id",
    ),
    (
        "inventory_.csv",
        "2026-01-08T02:00:00",
        "snapshot_date,location_id,product_id,on_hand_qty\n2026-01-20,north,P17,3",
    ),
    ("Inventory_2026-01-20.csv", "2026-01-08T02:00:00", "a,b\n1,2"),
    ("products_notes.txt", "2026-01-08T02:00:00", "not a delivery"),
]
