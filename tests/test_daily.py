"""End-to-end tests of the daily pipeline, from CSV files to reports. All shop, customer and order data is synthetic."""

from __future__ import annotations

import csv
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.feeds import FEEDS
from tallyhouse.plans import queries
from tests.support import to_row_multiset

FIRST_DAY_ROWS = {
    "customers": [
        "K1,ida@example.test,Ida,Test,or,us,2026-02-01T08:00:00Z,2026-02-01T08:00:00Z,Bronze,TRUE",
        "K2,jon@example.test,Jon,Test,NV,US,2026-02-02T08:00:00Z,2026-02-02T08:00:00Z,Silver,TRUE",
    ],
    "products": [
        "MUG,m-1,Mug,Kitchen,Clay,10.00,4.00,TRUE,2026-01-01T00:00:00Z",
        'RUG,r-1,"Rug, round",Floor,Loom,50.00,30.00,TRUE,2026-01-01T00:00:00Z',
    ],
    "order_headers": [
        "A,K1,2026-03-02T09:00:00Z,PAID,USD,70.00,5.00,0.00,0.00,65.00,2026-03-02T09:00:00Z,web",
        "B,K2,2026-03-02T10:00:00Z,PAID,USD,50.00,0.00,0.00,0.00,50.00,2026-03-02T10:00:00Z,web",
        "C,K3,2026-03-02T11:00:00Z,PAID,USD,10.00,0.00,0.00,0.00,10.00,2026-03-02T11:00:00Z,app",
    ],
    "order_lines": [
        "A1,A,MUG,2,10.00,0.00,20.00,2026-03-02T09:00:00Z",
        "A2,A,RUG,1,50.00,5.00,45.00,2026-03-02T09:00:00Z",
        "B1,B,RUG,1,50.00,0.00,50.00,2026-03-02T10:00:00Z",
        "C1,C,MUG,1,10.00,0.00,10.00,2026-03-02T11:00:00Z",
    ],
    "inventory": [
        "2026-03-02,barn,MUG,100,0,100,2026-03-02T22:00:00Z",
        "2026-03-02,BARN,RUG,9,1,8,",
    ],
}

# K1 moves up a loyalty tier, K2 is deleted at the source and K3 arrives late. The mug price rises, order B is
# cancelled, and line D1 is duplicated.
SECOND_DAY_ROWS = {
    "customers": [
        "K1,ida@example.test,Ida,Test,OR,US,2026-02-01T08:00:00Z,2026-03-03T08:00:00Z,Gold,TRUE",
        "K3,kim@example.test,Kim,Test,UT,US,2026-03-03T07:00:00Z,2026-03-03T07:00:00Z,Bronze,TRUE",
    ],
    "products": [
        "MUG,m-1,Mug,Kitchen,Clay,12.00,5.00,TRUE,2026-03-03T06:00:00Z",
        FIRST_DAY_ROWS["products"][1],
    ],
    "order_headers": [
        "B,K2,2026-03-02T10:00:00Z,CANCELLED,USD,50.00,0.00,0.00,0.00,50.00,2026-03-03T10:00:00Z,web",
        "D,K1,2026-03-03T12:00:00Z,PAID,USD,36.00,0.00,0.00,0.00,36.00,2026-03-03T12:00:00Z,web",
    ],
    "order_lines": ["D1,D,MUG,3,12.00,0.00,36.00,2026-03-03T12:00:00Z"] * 2,
    "inventory": [
        "2026-03-03,BARN,MUG,97,0,97,2026-03-03T22:00:00Z",
        "2026-03-03,BARN,RUG,9,0,9,",
    ],
}


class CliSite:
    """A test site driven entirely through the CLI."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.site = str(folder / "site")

    def deliver(self, day: str, rows_by_entity: dict[str, list[str]]) -> int:
        delivery_dir = self.folder / day
        delivery_dir.mkdir(exist_ok=True)
        for feed in FEEDS:
            lines = [
                ",".join(feed.source_columns),
                *rows_by_entity.get(feed.entity, []),
            ]
            (delivery_dir / f"{feed.entity}_{day}.csv").write_text("\n".join(lines))
        return cli.main(["daily", self.site, str(delivery_dir)])

    def run(self, *args: str) -> list[tuple]:
        output_path = str(self.folder / uuid.uuid4().hex)
        assert cli.main([*args, "--output", output_path]) == 0
        return sorted(to_row_multiset(pq.read_table(output_path)).elements(), key=str)

    def sql(self, statement: str) -> list[tuple]:
        return self.run("sql", self.site, statement)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> CliSite:
    """Return a site after running the first day, the second day, and a rerun of the second day."""
    shop = CliSite(tmp_path_factory.mktemp("shop"))
    assert shop.deliver("2026-03-02", FIRST_DAY_ROWS) == 0
    assert shop.sql(
        "SELECT order_line_id FROM fct_order_lines WHERE customer_key = 'UNKNOWN~0'"
    ) == [("C1",)]
    assert [row[1:] for row in shop.run("stream", shop.site, "daily-sales")] == [
        (3, 0, 5, 130, 5, 125)
    ]
    for _ in range(2):
        assert shop.deliver("2026-03-03", SECOND_DAY_ROWS) == 0
    return shop


def test_order_lines_join_to_point_in_time_dimension_versions(shop):
    columns = "order_line_id, customer_key, product_key, is_cancelled, cost_amount"
    assert shop.sql(f"SELECT {columns} FROM fct_order_lines") == [
        ("A1", "K1~1", "MUG~1", False, 8),
        ("A2", "K1~1", "RUG~1", False, 30),
        ("B1", "K2~1", "RUG~1", True, 30),
        ("C1", "K3~1", "MUG~1", False, 4),
        ("D1", "K1~2", "MUG~2", False, 15),
    ]


def test_reports_restate_first_day_and_show_latest_inventory(shop):
    assert shop.sql(
        "SELECT day(order_date), * EXCEPT (order_date) FROM sales_daily_summary"
    ) == [
        (2, 2, 1, 4, 80, 5, 75, 33, Decimal("37.50")),
        (3, 1, 0, 3, 36, 0, 36, 21, 36),
    ]
    assert shop.sql("SELECT * EXCEPT (snapshot_date) FROM inv_by_location") == [
        ("BARN", 2, 106, 0, 106, 755)
    ]


def test_stream_resumes_with_second_day_loads(shop):
    daily_sales = shop.run("stream", shop.site, "daily-sales")
    assert [row[1:] for row in daily_sales] == [
        (2, 1, 4, 80, 5, 75),
        (1, 0, 3, 36, 0, 36),
    ]


def test_dq_issues_contains_exactly_the_seeded_issues(shop):
    assert shop.sql("SELECT check_name, record_key FROM dq_issues") == [
        ("cancelled_order_with_amount", "B"),
        ("deleted_in_source", "K2"),
        ("duplicate_record_received", "D1"),
        ("order_before_customer_created", "C"),
    ]
    assert shop.sql("SELECT status, count(*) FROM test_results GROUP BY status") == [
        ("pass", 89)
    ]
    assert shop.sql("SELECT DISTINCT status FROM acceptance_checks") == [("PASS",)]


def test_custom_expectations_report_pass_or_fail(shop, tmp_path):
    checks = [
        "requirement,check_name,expected,statement",
        "Sales,net,111.00,SELECT sum(net_sales_amount) FROM rpt_daily_sales;",
        "Tiers,up,\"K1~1:Bronze,K1~2:Gold\",SELECT tier_trail FROM customer_change_trail WHERE customer_id = 'K1'",
        "Sales,orders,5,SELECT count(*) FROM fct_orders",
        "Sales,absent order,PAID,SELECT order_status FROM fct_orders WHERE order_id = 'Z'",
        "Slips,many values,A,SELECT order_id FROM fct_orders",
        "Slips,no query,1,DROP VIEW fct_orders",
    ]
    (tmp_path / "checks.csv").write_text("\n".join(checks))
    assert (
        cli.main(
            [
                "expect",
                shop.site,
                str(tmp_path / "checks.csv"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert set(to_row_multiset(pq.read_table(tmp_path / "out"))) == {
        ("Sales", "net", "111.00", "111.00", "PASS"),
        ("Tiers", "up", "K1~1:Bronze,K1~2:Gold", "K1~1:Bronze,K1~2:Gold", "PASS"),
        ("Sales", "orders", "5", "4", "FAIL"),
        ("Sales", "absent order", "PAID", None, "FAIL"),
        ("Slips", "many values", "A", None, "FAIL"),
        ("Slips", "no query", "1", None, "FAIL"),
    }


def test_maintenance_commands(shop):
    trend = shop.run("quality", shop.site)
    assert ({row[0] for row in trend}, sum(row[3] for row in trend)) == ({3}, 4)
    assert shop.sql("SELECT count(*) FROM rejects") == [(0,)]
    assert all(0 <= age < 3600 for _, _, _, age, _ in shop.run("freshness", shop.site))
    assert (
        shop.run("repoint", shop.site, "fct_orders")
        == shop.run("drift", str(shop.folder / "2026-03-03"))
        == []
    )


def test_compact_and_extracts_commands(shop, tmp_path):
    rows_before = shop.sql("SELECT * FROM fct_order_lines")
    assert (
        cli.main(["compact", shop.site])
        == cli.main(["extracts", shop.site, str(tmp_path), "--mask", "?"])
        == 0
    )
    assert shop.sql("SELECT * FROM fct_order_lines") == rows_before
    (loom_extract_path,) = tmp_path.glob("brand-loom-*/data")
    assert set(
        to_row_multiset(
            pq.read_table(loom_extract_path, columns=["order_line_id", "email"])
        )
    ) == {("A2", "?"), ("B1", "?")}


def test_missing_key_fails_run_but_tables_are_still_published(spark, tmp_path):
    shop = CliSite(tmp_path)
    lines = [",A,MUG,1,10.00,0.00,10.00,", "A1,A,MUG,1,10.00,0.00,10.00,"]
    assert shop.deliver("2026-03-02", {"order_lines": lines}) == 1
    assert shop.sql("SELECT order_line_id FROM fct_order_lines") == [("A1",)]


@pytest.mark.parametrize("job", ["build_verdicts"])
def test_job_exits_with_code_one_after_failed_build(spark, messy, empty, job):
    assert [cli.main(["job", job, data_dir]) for data_dir in (messy, empty)] == [1, 0]


def test_unbuilt_site_reports_error(spark, tmp_path, caplog):
    assert cli.main(["sql", str(tmp_path), "SELECT * FROM fct_orders"]) == 2
    assert "no table has been published" in caplog.text
    assert cli.main(["expect", str(tmp_path), str(tmp_path / "absent.csv")]) == 2


def test_commands_preserve_existing_session_time_zone(spark, shop):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_list_command_prints_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(cli.discover_jobs())
