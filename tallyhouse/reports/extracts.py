"""Per-brand order line extracts, stored separately for each brand team with customer names and emails masked."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.catalog import Models
from tallyhouse.operators.joins import lookup_join
from tallyhouse.parallel import parallel_map
from tallyhouse.sources.files import Folder, ScratchFolder, written_file_registry
from tallyhouse.sources.table import Table

MASK = "***"
MASKED_COLUMNS = ("first_name", "last_name", "email")
# Name of the extract for order lines without a brand. No team owns it.
UNASSIGNED = "unassigned"


def brand_lines(models: Models, mask: str = MASK) -> DataFrame:
    """Return order lines with brand, category and masked customer as of the sale. Unknown products get a null brand."""
    brand = F.when(F.col("version_number") > 0, F.col("brand")).alias("brand")
    masked_columns = (
        F.when(F.isnotnull(name), mask).alias(name) for name in MASKED_COLUMNS
    )
    products = models.dim_product.select("product_key", brand, "category")
    customers = models.dim_customer.select(
        "customer_key", *masked_columns, "state_code", "loyalty_tier"
    )
    return lookup_join(
        lookup_join(models.fct_order_lines, products, "product_key"),
        customers,
        "customer_key",
    ).select(
        *(
            "order_line_id",
            "brand",
            "category",
            "order_id",
            "order_date",
            "product_id",
            "customer_id",
        ),
        *(
            *MASKED_COLUMNS,
            "state_code",
            "loyalty_tier",
            "is_cancelled",
            "quantity",
            "net_amount",
            "margin_amount",
        ),
    )


def brand_folder_name(brand: Column) -> Column:
    """Build a brand's folder name from a readable slug and a hash that prevents collisions on any file system."""
    slug = F.substring(F.regexp_replace(F.lower(brand), "[^a-z0-9]+", "-"), 1, 40)
    return F.coalesce(
        F.concat(F.lit("brand-"), slug, F.lit("-"), F.sha2(brand, 256)),
        F.lit(UNASSIGNED),
    )


class BrandExtracts:
    """One stored table per brand under a root folder, so that access can be granted per brand team."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(self, extract: str) -> Table:
        return Table(self.spark, f"{self.folder.path}/{extract}")

    def publish(self, lines: DataFrame) -> list[str]:
        """Overwrite each extract atomically. A brand with no remaining lines gets an empty extract.

        Returns the superseded files from earlier runs. They are invisible to readers; the operator should delete them.
        """
        with ScratchFolder(self.spark, self.folder.path) as scratch:
            by_extract = lines.withColumn(
                "extract", brand_folder_name(F.col("brand"))
            ).hint("rebalance", "extract")
            by_extract.write.parquet(scratch.path, partitionBy="extract")
            staged_extracts = {
                name.removeprefix("extract=")
                for name in scratch.subfolders("extract=*")
            }

            def overwrite_extract(extract: str) -> list[str]:
                table = self.table(extract)
                data_dir = f"data/{uuid.uuid4().hex}"
                if extract in staged_extracts:
                    table.folder.take_in(f"{scratch.path}/extract={extract}", data_dir)
                table.publish(
                    table.latest(),
                    lines.schema,
                    written_file_registry.add(table.folder, f"{data_dir}/part-*"),
                )
                return table.unreferenced_files()

            superseded = parallel_map(
                self.spark, overwrite_extract, {*staged_extracts, *self._extracts()}
            )
        return written_file_registry.remove_among(
            {path for paths in superseded for path in paths}
        )

    def read(self) -> DataFrame:
        """Read the order lines of all extracts."""
        versions = parallel_map(
            self.spark, lambda extract: self.table(extract).current(), self._extracts()
        )
        return self.table(UNASSIGNED).read(
            files=[path for version in versions for path in version.files]
        )

    def _extracts(self) -> list[str]:
        return [UNASSIGNED, *self.folder.subfolders("brand-*")]
