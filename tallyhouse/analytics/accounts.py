"""Identity resolution for customer accounts that share email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize
from tallyhouse.sources.files import ScratchFolder


def find_linked_accounts(customers_df: DataFrame) -> DataFrame:
    """Assign each customer to a connected component of shared emails, identified by its smallest customer id.

    Customers sharing an email are linked to the smallest id among them rather than pairwise, so the edge count stays
    linear even for a widely used placeholder address.
    """
    customer_emails_df = (
        customers_df.filter("customer_id IS NOT NULL")
        .select("customer_id", "email")
        .distinct()
    )
    with ScratchFolder(customers_df.sparkSession) as scratch:
        return materialize(
            _assign_account_groups(
                materialize(customer_emails_df, scratch.path), scratch.path
            )
        )


def _assign_account_groups(
    customer_emails_df: DataFrame, scratch_dir: str
) -> DataFrame:
    email_stats_df = customer_emails_df.groupBy("email").agg(
        F.min("customer_id").alias("parent"), F.count("*").alias("holders")
    )
    edges_df = lookup_join(
        customer_emails_df, email_stats_df.filter("holders > 1"), "email", "inner"
    ).filter("parent < customer_id")
    components_df = find_connected_components(
        edges_df.selectExpr("customer_id AS node", "parent"), scratch_dir
    )

    group_sizes_df = components_df.groupBy(F.col("parent").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_df = (
        customer_emails_df.select("customer_id")
        .distinct()
        .join(
            components_df.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .select("customer_id", F.coalesce("parent", "customer_id").alias("group_id"))
    )
    return lookup_join(members_df, group_sizes_df, "group_id").fillna({"group_size": 1})
