"""Customer identity resolution: ids that belong to one person.

Two customer ids are linked when any of their master records share a
normalised e-mail address (trimmed, lower-cased, non-empty) or a phone key
(the digits of the number, used when there are at least seven); links are
transitive. Each id gets the smallest id of its connected group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.sources.store import read_input

MIN_PHONE_DIGITS = 7


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customerID, key) for every usable e-mail and phone key."""
    rows = customers.filter(F.col("customerID").isNotNull())
    email = F.lower(F.trim(F.col("email_address")))
    digits = F.regexp_replace(F.col("phone_number"), "[^0-9]", "")
    emails = rows.select("customerID", F.concat(F.lit("e:"), email).alias("key")).filter(
        email.isNotNull() & (email != "")
    )
    phones = rows.select("customerID", F.concat(F.lit("p:"), digits).alias("key")).filter(
        F.length(digits) >= MIN_PHONE_DIGITS
    )
    return emails.unionByName(phones)


def identity_clusters(customers: DataFrame) -> DataFrame:
    ids = customers.select("customerID").filter(F.col("customerID").isNotNull()).distinct()
    comps = connected_components(ids, identity_keys(customers), node="customerID", key="key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "customerID", F.col("component").alias("cluster_id"), "cluster_size"
    )


def identity_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return identity_clusters(read_input(spark, folder, "shop_customers"))
