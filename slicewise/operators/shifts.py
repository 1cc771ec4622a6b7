"""Working hours of couriers: trips in flight at once, and stretches of work between breaks.

A courier's trips are first summarised per hour or per day. Only these summaries, whose number
is bounded by the calendar, are ordered over a courier's whole history, so even a courier id
that holds a great share of all trips never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.time import minutes_long


def runner_shift_load(deliveries: DataFrame) -> DataFrame:
    """Per courier and hour of pickup, the pickups and the most trips in flight at one moment.

    A trip is in flight from its pickup up to, but not including, its end. Trips picked up in
    earlier hours count as long as they last.
    """
    trips = deliveries.where("delivered and runner_id is not null and pickup_time is not null "
                             "and duration_min > 0")
    end = F.col("pickup_time") + minutes_long(F.col("duration_min"))
    changes = trips.select("runner_id", F.explode(F.array(
        F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("e")) \
        .select("runner_id", "e.at", "e.change") \
        .withColumn("hour_start", _hour_start("at"))

    # The default frame takes all changes of one moment together.
    within_hour = Window.partitionBy("runner_id", "hour_start").orderBy("at")
    hours = changes.withColumn("level", F.sum("change").over(within_hour)) \
        .groupBy("runner_id", "hour_start").agg(
            F.count_if(F.col("change") > 0).alias("trips"),
            F.sum("change").alias("change"),
            F.max("level").alias("peak"),
            F.min("at").alias("first_change"))
    earlier_hours = Window.partitionBy("runner_id").orderBy("hour_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier_hours), F.lit(0))
    # Until the first change in an hour, all trips carried into it are in flight.
    peak = F.when(F.col("first_change") > F.col("hour_start"), F.greatest("peak", F.lit(0))) \
        .otherwise(F.col("peak"))
    return hours.select("runner_id", "hour_start", "trips",
                        (carried + peak).alias("max_in_flight")).where("trips > 0")


def _hour_start(column: str):
    ts = F.col(column)
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def runner_work_sessions(deliveries: DataFrame, break_min: int = 240) -> DataFrame:
    """Each courier's trips grouped into sessions: a pickup more than ``break_min`` minutes after
    the one before it starts the next session. A trip without a duration ends at its pickup."""
    end = F.col("pickup_time") + minutes_long(F.coalesce("duration_min", F.lit(0)))
    trips = deliveries.where("delivered and runner_id is not null and pickup_time is not null") \
        .select("runner_id", F.to_date("pickup_time").alias("day"),
                F.col("pickup_time").alias("started_at"), F.col("pickup_time").alias("last_pickup"),
                end.alias("ended_at"), F.lit(1).alias("trips"), F.col("distance_km").alias("km"))
    # Stretches of one day first; then those that no long break separates, over all days.
    stretches = _merge_close(trips, ["runner_id", "day"], break_min)
    return _merge_close(stretches, ["runner_id"], break_min) \
        .select("runner_id", "started_at", "ended_at", "trips", "km")


def _merge_close(work: DataFrame, keys: list[str], break_min: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.col("started_at") - F.lag("last_pickup").over(in_order)
    return work.withColumn("after_break", (pause > minutes_long(break_min)).cast("int")) \
        .withColumn("session", F.coalesce(F.sum("after_break").over(in_order), F.lit(0))) \
        .groupBy(*keys, "session").agg(
            F.min("started_at").alias("started_at"), F.max("last_pickup").alias("last_pickup"),
            F.max("ended_at").alias("ended_at"), F.sum("trips").alias("trips"),
            F.sum("km").cast("decimal(20,3)").alias("km")) \
        .drop("session")
