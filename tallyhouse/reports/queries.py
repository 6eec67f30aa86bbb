"""Report entry points that run end to end from the raw tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.catalog import Models
from tallyhouse.reports import extracts
from tallyhouse.session import new_work_folder


def publish_brand_extracts(
    spark: SparkSession, data_dir: str, extracts_dir: str | None = None
) -> DataFrame:
    """Write one order line extract per brand, with names and emails masked, and read them all back."""
    brand_extracts = extracts.BrandExtracts(
        spark, extracts_dir or new_work_folder(spark, "extracts")
    )
    brand_extracts.publish(extracts.brand_lines(Models.in_folder(spark, data_dir)))
    return brand_extracts.read()
