"""Customer and product history, and the four dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import CUSTOMERS, INVENTORY, PRODUCTS, Feed
from tallyhouse.functions.records import alias_columns
from tallyhouse.models.current import drop_null_keys
from tallyhouse.operators.history import (
    SEEN_DATE_COLUMNS,
    Recency,
    update_history,
    build_snapshot_history,
)
from tallyhouse.operators.point_in_time import join_as_of

# The unknown member, which facts reference when no version matches, and the sentinel validity dates.
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_KEY = "UNKNOWN~0"
UNKNOWN_LABEL = "Unknown"
MIN_VALID_FROM = date(1900, 1, 1)
MAX_VALID_TO = date(9999, 12, 31)

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# The loyalty tier as of a customer version, and the full name and tier from that customer's latest version.
AS_OF_AND_CURRENT_COLUMNS = ("tier_then", "name_today", "tier_today")


@dataclass(frozen=True)
class VersionedDimension:
    """An SCD Type 2 dimension built from a feed of full snapshots.

    ``attributes`` are listed in output column order; ``labels`` are the columns set to 'Unknown' on the unknown member.
    """

    name: str
    feed: Feed
    attributes: tuple[str, ...]
    labels: tuple[str, ...]

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def version_id(self) -> str:
        return f"{self.name}_version_id"

    @property
    def history_name(self) -> str:
        return f"{self.feed.entity}_history"

    @property
    def table_name(self) -> str:
        return f"dim_{self.name}"

    @property
    def tracked(self) -> list[str]:
        """The change-tracked columns. A change in any of them creates a new version."""
        return [column for column in self.feed.content if column != self.id]

    def history(self, snapshots: DataFrame, latest: Column | None = None) -> DataFrame:
        """Build the full version history from typed snapshots, keyed by ``id~version_number``."""
        return self._arranged(
            build_snapshot_history(
                snapshots, self.id, self.tracked, self._recency, latest
            )
        )

    def advanced_history(
        self, history: DataFrame, snapshots: DataFrame, latest: Column | None = None
    ) -> DataFrame:
        """Update ``history`` incrementally from only the rows ``update_history`` requires. Matches a full rebuild."""
        return self._arranged(
            update_history(
                history, snapshots, self.id, self.tracked, self._recency, latest
            )
        )

    def dimension(self, history: DataFrame) -> DataFrame:
        """Build the dimension: each version with its effective range for fact joins, plus the unknown member.

        The first version is backdated to 1900 so that an order still matches a late-arriving customer record.
        """
        min_ts = _midnight_timestamp(MIN_VALID_FROM)
        max_ts = _midnight_timestamp(MAX_VALID_TO)
        versions = history.select(
            F.col(self.version_id).alias(self.key),
            self.id,
            "version_number",
            *self.attributes,
            "valid_from",
            "valid_to",
            F.when(F.col("version_number") == 1, min_ts)
            .otherwise(F.col("valid_from"))
            .alias("effective_from"),
            F.coalesce("valid_to", max_ts).alias("effective_to"),
            "is_current",
            "is_deleted_in_source",
        )
        unknown_member = history.sparkSession.range(0, 1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in self._unknown_values.items()),
            *alias_columns(
                valid_from=min_ts, effective_from=min_ts, effective_to=max_ts
            ),
        )
        return versions.unionByName(unknown_member, allowMissingColumns=True)

    def as_of(
        self,
        fact_df: DataFrame,
        dim_df: DataFrame,
        timestamp_col: str,
        attributes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add the surrogate key of the version effective at ``timestamp_col``, falling back to the unknown member.

        ``attributes`` maps additional output columns to their source columns in the dimension.
        """
        column_map = {self.key: self.key, **(attributes or {})}
        versions = dim_df.filter("version_number > 0").select(
            self.id,
            "version_number",
            "effective_from",
            "effective_to",
            *(F.col(column).alias(name) for name, column in column_map.items()),
        )
        is_unmatched = F.isnull(self.key)
        fallbacks = {
            name: F.when(is_unmatched, self._unknown_values[column]).otherwise(
                F.col(name)
            )
            for name, column in column_map.items()
            if column in self._unknown_values
        }
        return join_as_of(
            fact_df, versions, self.id, timestamp_col, list(column_map)
        ).withColumns(fallbacks)

    @property
    def _recency(self) -> Recency:
        # Within a delivery, a row with a null updated_at takes precedence over the others.
        return [F.isnull("updated_at"), *self.feed.recency]

    @property
    def _unknown_values(self) -> dict[str, str | int | bool]:
        return {
            self.key: UNKNOWN_KEY,
            self.id: UNKNOWN_ID,
            "version_number": 0,
            **dict.fromkeys(self.labels, UNKNOWN_LABEL),
            "is_current": True,
            "is_deleted_in_source": False,
        }

    def _arranged(self, versions: DataFrame) -> DataFrame:
        return versions.select(
            F.concat(self.id, F.lit("~"), "version_number").alias(self.version_id),
            self.id,
            "version_number",
            *self.tracked,
            "valid_from",
            "valid_to",
            "is_current",
            "is_deleted_in_source",
            *SEEN_DATE_COLUMNS,
        )


CUSTOMER = VersionedDimension(
    name="customer",
    feed=CUSTOMERS,
    attributes=(
        "first_name",
        "last_name",
        "email",
        "state_code",
        "country_code",
        "loyalty_tier",
        "is_active",
        "created_at",
    ),
    labels=("first_name", "last_name"),
)

PRODUCT = VersionedDimension(
    name="product",
    feed=PRODUCTS,
    attributes=(
        "sku",
        "product_name",
        "brand",
        "category",
        "list_price",
        "unit_cost",
        "is_active",
    ),
    labels=("product_name", "brand", "category"),
)


def get_as_of_and_current_attributes(dim_customer: DataFrame) -> DataFrame:
    """Return customer versions with ``AS_OF_AND_CURRENT_COLUMNS`` added, excluding the unknown member."""
    latest_first = Window.partitionBy(CUSTOMER.id).orderBy(F.desc("version_number"))
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    tier = F.col("loyalty_tier")
    values = [
        tier,
        F.first(full_name).over(latest_first),
        F.first(tier).over(latest_first),
    ]
    return dim_customer.filter("version_number > 0").withColumns(
        dict(zip(AS_OF_AND_CURRENT_COLUMNS, values))
    )


def dim_location(inventory: DataFrame) -> DataFrame:
    """Return each location with its first snapshot date. Duplicates cannot affect a minimum, so no dedup is needed."""
    return (
        drop_null_keys(inventory, INVENTORY)
        .groupBy("location_id")
        .agg(F.min("snapshot_date").alias("first_snapshot_date"))
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension: one row per calendar day, with ISO weeks starting on Monday."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, (end - start).days + 1, numPartitions=1).select(
        day.alias("date_day"),
        F.year(day).alias("year_number"),
        F.quarter(day).alias("quarter_number"),
        F.month(day).alias("month_number"),
        F.monthname(day).alias("month_name"),
        F.trunc(day, "month").alias("month_start_date"),
        F.weekofyear(day).alias("iso_week_number"),
        F.day(day).alias("day_of_month"),
        (F.weekday(day) + 1).alias("iso_day_of_week"),
        F.dayname(day).alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def _midnight_timestamp(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")
