from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tallyhouse.session import get_session
from tests import made_up
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Deliberately use a non-UTC zone with a DST gap: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Return the path to the optional dataset with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(f"{data_root}/odd"):
        pytest.skip("TEST_DATA_DIR holds no folder 'odd'")
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write a synthetic dataset with low-cardinality keys, many key collisions and assorted data quality issues."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"),
        made_up.generate_messy_rows(seed=7),
        made_up.MESSY_UPLOADS,
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data(request) -> str:
    """Resolve an indirectly parametrized fixture name to its data directory."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def plan_of(spark, capsys):
    def explain_plan(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain_plan


@pytest.fixture
def written_plans(spark, plan_of, monkeypatch):
    """Return a function that runs a job and captures the physical plan of every DataFrame it writes."""

    def capture_plans(job: Callable[[], object]) -> str:
        written_dfs, df_class = [], type(spark.range(0))
        get_writer = df_class.write.fget
        with monkeypatch.context() as patch:
            patch.setattr(
                df_class,
                "write",
                property(lambda df: written_dfs.append(df) or get_writer(df)),
            )
            job()
        return "\n".join(map(plan_of, written_dfs))

    return capture_plans
