"""Tests for landing and loading files. All file contents are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import gzip
import random
import zlib
from collections import Counter
from datetime import date

import pytest

from tallyhouse.feeds import FEEDS, FILE_NAME, PRODUCTS, ROW_NUMBER
from tallyhouse.sources import queries
from tallyhouse.sources.drift import detect_header_drift
from tests import made_up
from tests.support import DuckDbReference, records, settings

NOON = "2026-01-06T12:00:00"


def quote_csv_field(value):
    return '"' + value.replace('"', '""') + '"'


def test_schema_drift(spark, tmp_path):
    matching_csv = ",".join(reversed(PRODUCTS.source_columns)).upper()
    drifted_csv = (
        '\n"two\nlines",'
        + ",".join(PRODUCTS.source_columns).replace("sku", " sku")
        + ",x,X\n1"
    )
    file_contents = {
        "products_fits.csv": matching_csv,
        "products_drifts.csv": drifted_csv,
        "other_1.csv": "a",
    }
    uploads = [(name, NOON, text) for name, text in file_contents.items()]
    actual = queries.schema_drift(
        spark, made_up.write_tables(tmp_path, {}, uploads)
    ).collect()
    expected_drift = [
        (" sku", "unexpected"),
        ("sku", "missing"),
        ("two\nlines", "unexpected"),
        ("x", "unexpected"),
    ]
    assert sorted(map(tuple, actual)) == [
        ("products", "products/products_drifts.csv.gz", *drift)
        for drift in expected_drift
    ]


def test_detects_drift_by_column_name_in_random_headers(spark):
    rng = random.Random(8)
    uploads = [
        ("products_empty.csv", NOON, "\n"),
        ("products_open.csv", NOON, '"sku\nbrand'),
    ]
    expected = {
        (name, column, "missing")
        for name, _, _ in uploads
        for column in PRODUCTS.source_columns
    }
    for i in range(200):
        extra_columns = [
            "".join(rng.choices('aÉ ,"\n\r', k=rng.randint(0, 4)))
            for _ in range(rng.randint(0, 3))
        ]
        columns = rng.sample(
            [*PRODUCTS.source_columns, *extra_columns], 8 + len(extra_columns)
        )
        quote_flags = [
            name.startswith('"') or set(name) & set(",\n\r") or rng.random() < 0.2
            for name in columns
        ]
        header = ",".join(
            quote_csv_field(name) if should_quote else name
            for name, should_quote in zip(columns, quote_flags)
        )
        text = (
            rng.choice(["", "\n", "\r\n", "\ufeff"])
            + header
            + rng.choice(["", "\r", '\n"1\n",2"', "\r\n1"])
        )
        file_name, delivered_columns = f"products_{i}.csv", {
            name.lower() for name in columns
        }
        uploads.append((file_name, NOON, text))
        expected |= {
            (file_name, name, "unexpected")
            for name in delivered_columns - set(PRODUCTS.source_columns)
        }
        expected |= {
            (file_name, name, "missing")
            for name in set(PRODUCTS.source_columns) - delivered_columns
        }

    actual = detect_header_drift(
        spark.createDataFrame(made_up.build_upload_table(uploads))
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        ("products", f"products/{file_name}.gz", *rest) for file_name, *rest in expected
    )


def count_sample_records(reference: DuckDbReference, entity: str) -> Counter:
    """Count the CSV records in each file not yet loaded. A record ends on a line that leaves no quoted field open."""
    return Counter(dict(reference.rows(f"""SELECT path, count(*) - 1 FROM (
                    SELECT '{entity}/' || file_name || '.gz' AS path FROM delivery_lines
                    WHERE file_name LIKE '{entity}_%' AND path NOT IN (SELECT _source_file_name FROM raw_{entity})
                    QUALIFY uploaded_at = min(uploaded_at) OVER (PARTITION BY file_name) AND 0 =
                        sum(length(line_text) - length(replace(line_text, '"', '')))
                            OVER (PARTITION BY file_name, uploaded_at ORDER BY line_number) % 2
                ) GROUP BY ALL HAVING count(*) > 1""")))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.entity)
def test_sample_uploads_load_completely(spark, sample, feed):
    actual = records(getattr(queries, f"load_{feed.entity}")(spark, sample))
    expected_counts = count_sample_records(DuckDbReference(sample), feed.entity)
    assert list(actual[0]) == [*feed.source_columns, FILE_NAME, ROW_NUMBER]
    positions = sorted((row[FILE_NAME], row[ROW_NUMBER]) for row in actual)
    assert positions == sorted(
        (file_name, i + 1)
        for file_name, count in expected_counts.items()
        for i in range(count)
    )
