"""Customer accounts whose successive purchases lie too far apart for one person."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.geo import EARTH_RADIUS_KM, MILES_PER_KM, great_circle_miles
from strata.operators.joins import sized_broadcast
from strata.plans import coffee
from strata.sources.store import read_input

#: Faster than an airliner with its ways to and from the airport.
MAX_MPH = 600.0
#: No two places are further apart than half way round the Earth.
FURTHEST_MILES = math.pi * EARTH_RADIUS_KM * MILES_PER_KM + 1


def impossible_travel(clean: DataFrame, customers: DataFrame, franchises: DataFrame, max_mph: float = MAX_MPH) -> DataFrame:
    """Sales that came too soon after the customer's previous one, with both sales.

    Only sales of known customers at franchises with coordinates count. A
    franchise with several places is as near as its nearest one. A customer's sales
    are put in order day by day, and each day's first sale follows the last one of
    the day before, so a customer with very many sales takes no task for itself.
    """
    places = (franchises.filter("franchiseID IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
              .groupBy("franchiseID").agg(F.collect_set(F.struct("latitude", "longitude")).alias("places")))
    places = sized_broadcast(places)
    known = sized_broadcast(customers.select("customerID").distinct())
    sale = F.struct("dateTime", "transactionID", "franchiseID")
    sales = (clean.join(places, "franchiseID", "left_semi").join(known, "customerID", "left_semi")
             .select("customerID", F.to_date("dateTime").alias("day"), sale.alias("sale")))
    days = sales.groupBy("customerID", "day").agg(F.max("sale").alias("last"))
    days = days.withColumn("before", F.lag("last").over(Window.partitionBy("customerID").orderBy("day"))).drop("last")
    within = F.lag("sale").over(Window.partitionBy("customerID", "day").orderBy("sale"))
    pairs = (sales.withColumn("within", within).join(days, ["customerID", "day"])
             .withColumn("previous", F.coalesce("within", "before"))
             .withColumn("hours", F.timestamp_diff("MICROSECOND", F.col("previous.dateTime"), F.col("sale.dateTime")) / 3.6e9)
             .filter((F.col("previous.franchiseID") != F.col("sale.franchiseID")) & (F.col("hours") * max_mph < FURTHEST_MILES))
             .select("customerID", *[F.col(f"previous.{c}").alias(f"previous_{c}") for c in ("transactionID", "franchiseID", "dateTime")],
                     "sale.transactionID", "sale.franchiseID", "sale.dateTime", "hours"))
    there = places.select(F.col("franchiseID").alias("previous_franchiseID"), F.col("places").alias("previous_places"))
    miles = F.array_min(F.flatten(F.transform("previous_places", lambda a: F.transform("places", lambda b: great_circle_miles(
        a.latitude, a.longitude, b.latitude, b.longitude)))))
    return (pairs.join(places, "franchiseID").join(there, "previous_franchiseID").withColumn("miles", miles)
            .filter(F.col("miles") > max_mph * F.col("hours"))
            .select("customerID", "previous_transactionID", "previous_franchiseID", "previous_dateTime",
                    "transactionID", "franchiseID", "dateTime", "miles", "hours"))


def impossible_travel_job(spark: SparkSession, folder: str) -> DataFrame:
    return impossible_travel(coffee.clean_sales(read_input(spark, folder, "shop_transactions")),
                             read_input(spark, folder, "shop_customers"), read_input(spark, folder, "shop_franchises"))


# -- reference SQL (DuckDB dialect) ----------------------------------------------
IMPOSSIBLE_TRAVEL_SQL = f"""
WITH clean AS ({coffee.CLEAN_SALES_SQL}),
p AS (SELECT DISTINCT franchiseID, latitude, longitude FROM shop_franchises WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT customerID, transactionID, franchiseID, dateTime,
             lag(transactionID) OVER w AS previous_transactionID, lag(franchiseID) OVER w AS previous_franchiseID,
             lag(dateTime) OVER w AS previous_dateTime
      FROM clean WHERE customerID IN (SELECT customerID FROM shop_customers WHERE customerID IS NOT NULL)
        AND franchiseID IN (SELECT franchiseID FROM p WHERE franchiseID IS NOT NULL)
      WINDOW w AS (PARTITION BY customerID ORDER BY dateTime, transactionID, franchiseID)),
x AS (SELECT a.franchiseID AS f, b.franchiseID AS g,
             sin(radians(a.latitude)) * sin(radians(b.latitude)) + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * cos(radians(a.longitude) - radians(b.longitude)) AS x
      FROM p a, p b WHERE a.franchiseID <> b.franchiseID),
d AS (SELECT f, g, min(round(6371 * acos(greatest(-1, least(1, x))), 4) * 0.621371) AS miles FROM x GROUP BY f, g)
SELECT customerID, previous_transactionID, previous_franchiseID, previous_dateTime, transactionID, franchiseID, dateTime,
       miles, date_diff('microsecond', previous_dateTime, dateTime) / 3.6e9 AS hours
FROM s JOIN d ON f = previous_franchiseID AND g = franchiseID
WHERE miles > 600 * date_diff('microsecond', previous_dateTime, dateTime) / 3.6e9
"""
