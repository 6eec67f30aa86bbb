"""Checkpointing for the narrow intermediate tables of a single operator run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import materialize
from tallyhouse.sources.files import ScratchFolder


class CheckpointWriter(ScratchFolder):
    """Writes tables with roughly as many rows as the operator's input, limiting the file count accordingly."""

    def __init__(self, spark: SparkSession, n_rows: int):
        super().__init__(spark)
        self.n_rows = n_rows

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame that stays available until the ``with`` block exits."""
        return materialize(df, self.path, about_rows=self.n_rows)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that must outlive the ``with`` block."""
        return materialize(df, about_rows=self.n_rows)
