"""Distances that field employees travelled between their recorded activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
DAY = ["user_erp_id", "punch_date"]


def great_circle_km(a: Column, b: Column) -> Column:
    """Kilometres between two structs with ``latitude`` and ``longitude`` in degrees (haversine formula)."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(
        F.sin((F.radians(b["longitude"]) - F.radians(a["longitude"])) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(across > 1, 1.0).otherwise(across)))


def travel_distance(tasks: DataFrame) -> DataFrame:
    """``user_erp_id, punch_date, n_stops, distance_km``: the ways between a day's stops, in order of time.

    A stop is a distinct time and place; activities without a time, or at latitude and
    longitude 0, have none.  Ways are added up within each hour and then from hour to
    hour, so that no task orders more than an hour of one employee's day.
    """
    stops = tasks.where("in_time is not null and not (latitude = 0 and longitude = 0)").select(
        *DAY, "in_time", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")).distinct()
    stop, hour = F.struct("in_time", "latitude", "longitude"), F.date_trunc("hour", "in_time")
    by_time = Window.partitionBy(*DAY, "hour").orderBy("stop")
    hours = stops.select(*DAY, hour.alias("hour"), stop.alias("stop")).withColumn("before", F.lag("stop").over(by_time)).groupBy(
        *DAY, "hour").agg(F.min("stop").alias("first"), F.max("stop").alias("last"), F.count("*").alias("n"),
                          F.sum(great_circle_km(F.col("before"), F.col("stop"))).alias("km"))
    from_last = great_circle_km(F.lag("last").over(Window.partitionBy(*DAY).orderBy("hour")), F.col("first"))
    return hours.withColumn("way", from_last).groupBy(*DAY).agg(
        F.sum("n").alias("n_stops"), F.sum(F.coalesce("km", F.lit(0.0)) + F.coalesce("way", F.lit(0.0))).alias("distance_km"))
