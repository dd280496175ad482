"""Deleting the data of customers without recent contact.

Ids are compared without the spaces and braces around them and without
regard to the case of A-Z, so no spelling of a deleted id stays behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digestline.functions.keys import plain_id
from digestline.functions.times import parse_entry_time


def inactive_customers(touchpoints: DataFrame, cutoff: str) -> DataFrame:
    """Customers whose every touchpoint was entered before ``cutoff`` (ISO-8601 with a zone), with time and number.

    A missing or unreadable entry time keeps the customer.
    """
    entered = parse_entry_time(F.col("entryTime"))
    per_id = touchpoints.groupBy(plain_id(F.col("customerId")).alias("customerId")).agg(
        F.max(entered).alias("last_activity_at"), F.count(F.lit(1)).alias("n_touchpoints"), F.count_if(entered.isNull()).alias("undated")
    )
    old = F.col("last_activity_at") < F.lit(cutoff).cast("timestamp")
    return per_id.where(F.col("customerId").isNotNull() & (F.col("undated") == 0) & old).drop("undated")


def rows_of(table: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Rows whose ``customerId`` belongs (``left_semi``) or does not belong (``left_anti``) to ``customers``, unchanged."""
    ids = customers.select(F.col("customerId").alias("_gone"))
    return table.join(ids, plain_id(table["customerId"]) == ids["_gone"], how)


def with_row_counts(customers: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """Adds how many rows of ``table`` each customer has."""
    counts = table.groupBy(plain_id(F.col("customerId")).alias("customerId")).agg(F.count(F.lit(1)).alias(name))
    return customers.join(counts, "customerId", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))


def orphaned_images(removed: DataFrame, kept: DataFrame) -> DataFrame:
    """Image URLs that only removed feedback used."""
    urls = removed.where(F.col("imageUrl").isNotNull()).select("imageUrl").distinct()
    return urls.join(kept.select("imageUrl"), "imageUrl", "left_anti")
