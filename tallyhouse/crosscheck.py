"""Reference SQL that the tests use to validate the Spark jobs.

Each package's ``sql`` directory contains one DuckDB query per result. The queries favor readability over
performance, and reference the raw tables and each other by name.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

# Jobs whose reference result name differs from the job name.
_RESULT_NAME_BY_JOB = {
    "publish_brand_extracts": "brand_lines",
    "stream_orders_current": "current_orders",
    "stream_distinct_line_versions": "line_versions",
    "stream_daily_sales": "daily_sales_totals",
    "stream_customer_history": "customer_versions",
    "stream_product_history": "product_versions",
    "stream_inventory_totals": "inventory_totals",
}


@cache
def definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_result_name(job_name: str) -> str | None:
    """Return the name of the reference result that covers a job's full output, or None if there is none."""
    name = _RESULT_NAME_BY_JOB.get(job_name, job_name)
    return name if name in definitions() else None


def statement(name: str, stored: Collection[str] = ()) -> str:
    """Build the query for a result, inlining its dependencies as CTEs unless they are ``stored`` as tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", definitions()[cte_name]):
            if (
                dependency in definitions()
                and dependency not in ctes
                and dependency not in stored
            ):
                add_cte(dependency)
        ctes[cte_name] = definitions()[cte_name]

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
