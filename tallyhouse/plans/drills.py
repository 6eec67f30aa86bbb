"""Recovery drills: inject a failure into a job, restart it, and report what was visible to readers.

Failures are injected at the riskiest point, when data is written but not yet committed. Run the drills against a
new cluster or file system before using it for the daily run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.instants import timestamp_literal, to_epoch_micros
from tallyhouse.plans.build import run_build
from tallyhouse.plans.statistics import StageLog, compute_control_totals
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.loading import LoadResult, RawZone
from tallyhouse.sources.raw import RawTables
from tallyhouse.streaming.arrivals import load_arrivals

_INJECTED_FAILURE_MESSAGE = "stopped by a recovery drill"


def restart_load(
    spark: SparkSession, path: str, uploads_df: DataFrame, cutoff: date
) -> RawZone:
    """Land uploads under ``path`` and load them as a stream, with one injected failure.

    Rows uploaded before ``cutoff`` are written, but the stream fails before committing them to any table. The
    restart reprocesses those files along with the remaining ones, and a final run finds no new data.
    """
    landing = LandingFolder(spark, f"{path}/landing")
    raw_path = f"{path}/raw"
    checkpoint_path = f"{path}/checkpoint"
    is_before_cutoff = F.col("uploaded_at") < timestamp_literal(to_epoch_micros(cutoff))
    landing.land(uploads_df.filter(is_before_cutoff))
    with _suppress_injected_failure():
        load_arrivals(
            landing,
            RawZone(spark, raw_path, before_publish=_inject_load_failure),
            checkpoint_path,
        ).awaitTermination()

    landing.land(uploads_df.filter(~is_before_cutoff))
    for _ in range(2):
        load_arrivals(
            landing, RawZone(spark, raw_path), checkpoint_path
        ).awaitTermination()
    return RawZone(spark, raw_path)


def restart_build(
    spark: SparkSession, path: str, initial_raw: RawTables, raw: RawTables
) -> DataFrame:
    """Build from ``initial_raw``, then fail a build from ``raw`` while it writes the order lines, and resume it.

    Returns the control totals visible to a reader at the 'stopped' and 'resumed' stages. Each stage reopens the
    warehouse, so it relies only on persisted state.
    """
    stage_log = StageLog(spark)
    run_build(Warehouse(spark, path), initial_raw)
    with _suppress_injected_failure():
        run_build(
            Warehouse(spark, path, on_write={"fct_order_lines": _inject_task_failure}),
            raw,
            label="drill",
        )
    stage_log.record("stopped", compute_control_totals(Warehouse(spark, path)))
    run_build(Warehouse(spark, path), raw, label="drill")
    stage_log.record("resumed", compute_control_totals(Warehouse(spark, path)))
    return stage_log.rows()


def _inject_load_failure(load: LoadResult) -> None:
    raise RuntimeError(
        f"{_INJECTED_FAILURE_MESSAGE} after writing {len(load.files)} files"
    )


def _inject_task_failure(rows: DataFrame) -> DataFrame:
    """Append a partition whose task fails during or after the writes of the other partitions."""
    failing_df = rows.sparkSession.range(0, 1, numPartitions=1).filter(
        F.assert_true(F.col("id") < 0, _INJECTED_FAILURE_MESSAGE).isNotNull()
    )
    return rows.unionByName(failing_df.drop("id"), allowMissingColumns=True)


@contextmanager
def _suppress_injected_failure() -> Iterator[None]:
    """Suppress the injected failure and re-raise any other error."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
