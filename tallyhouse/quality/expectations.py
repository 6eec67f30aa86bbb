"""User-defined data quality checks, each a SQL query over the views with an expected value."""

from __future__ import annotations

import csv
import io
import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib.resources import files

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.parallel import parallel_map
from tallyhouse.session import create_local_df
from tallyhouse.sources.files import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Expectation:
    """A check whose ``statement`` is a scalar query. The result is compared with ``expected`` as a string."""

    check_name: str
    expected: str
    statement: str
    requirement: str | None = None


def read_expectations(
    spark: SparkSession, path: str | None = None
) -> list[Expectation]:
    """Read checks from a CSV file with the ``Expectation`` columns, by default the bundled ``example_checks.csv``."""
    if path:
        folder = Folder(spark, posixpath.dirname(path) or ".")
        file_name = posixpath.basename(path)
        if not folder.holds(file_name):
            raise FileNotFoundError(f"there is no file of checks at {path}")
        content = folder.read(file_name)
    else:
        content = files(__package__).joinpath("example_checks.csv").read_bytes()
    reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [
        Expectation(
            row["check_name"], row["expected"], row["statement"], row.get("requirement")
        )
        for row in reader
    ]


def evaluate_expectations(
    spark: SparkSession,
    run_sql: Callable[[str], DataFrame],
    expectations: Sequence[Expectation],
) -> DataFrame:
    """Run each check with ``run_sql`` and return its expected value, actual value and PASS or FAIL status.

    A statement that returns no value or fails to execute fails only its own check. Statements run as subqueries,
    so they cannot modify data.
    """
    if not expectations:
        raise ValueError("there are no checks to evaluate")

    def evaluate_check(check: Expectation) -> tuple[str | None, ...]:
        try:
            (actual,) = run_sql(
                f"SELECT CAST((\n{check.statement.strip().rstrip(';')}\n) AS string)"
            ).first()
        except (PySparkException, Py4JJavaError) as error:
            log.error("check %s could not be run: %s", check.check_name, error)
            actual = None
        status = "PASS" if actual is not None and actual == check.expected else "FAIL"
        return check.requirement, check.check_name, check.expected, actual, status

    schema = "requirement string, check_name string, expected string, actual string, status string"
    return create_local_df(
        spark, parallel_map(spark, evaluate_check, expectations), schema
    )
