"""Sales seen from the day of purchase.

Bookings carry travel dates only; when a trip was bought is in its purchase log.  The
log repeats rows, so it is reduced to one row per trip before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.dates import month_start, stay_nights, stay_total_price
from tripstar.operators.dedup import distinct_flights, distinct_stays


def _purchase_days(purchases: DataFrame) -> DataFrame:
    """The day on which each trip was bought; trips without a time are left out."""
    return purchases.where("purchased_at IS NOT NULL").select("trip_id", "purchased_at").distinct() \
        .select("trip_id", F.to_date("purchased_at").alias("purchase_date"))


def booking_lead_time_curve(flights: DataFrame, purchases: DataFrame) -> DataFrame:
    """Seats sold by days before departure, and seats on the books at that point.

    The curve of a month runs backwards from the earliest purchase.  Its window holds one
    row for each number of days, not the seats.
    """
    seats = distinct_flights(flights, ["departure_date", "price"]).where("departure_date IS NOT NULL")
    sold = seats.join(_purchase_days(purchases), "trip_id").groupBy(
        month_start("departure_date").alias("departure_month"),
        F.datediff("departure_date", "purchase_date").alias("days_before")).agg(
        F.count(F.lit(1)).alias("seats_sold"), F.avg("price").alias("avg_ticket_price"))
    month = Window.partitionBy("departure_month")
    earlier = month.orderBy(F.desc("days_before")).rowsBetween(Window.unboundedPreceding, 0)
    return sold.withColumn("seats_on_books", F.sum("seats_sold").over(earlier)).withColumn(
        "share_on_books", F.col("seats_on_books") / F.sum("seats_sold").over(month))


def sales_volume_alerts(purchases: DataFrame, weeks: int = 8, low: float = 0.5,
                        high: float = 2.0) -> DataFrame:
    """Trips sold per day against the median of the same weekday in the weeks before.

    Days without any sale count as 0.  The first ``weeks`` weeks have no expectation.
    Each day hands its number on to the same weekday of the following weeks, so nothing
    but the day series is shuffled.
    """
    sold = _purchase_days(purchases).groupBy("purchase_date").agg(F.count(F.lit(1)).alias("n"))
    span = sold.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    days = span.where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("purchase_date"))
    series = days.join(sold, "purchase_date", "left").select(
        "purchase_date", F.coalesce("n", F.lit(0)).cast("long").alias("trips_sold"))
    before = series.select(
        F.explode(F.array(*[F.date_add("purchase_date", 7 * k) for k in range(1, weeks + 1)]))
        .alias("purchase_date"), "trips_sold").groupBy("purchase_date").agg(
        F.when(F.count(F.lit(1)) == weeks, F.median("trips_sold")).alias("expected_trips"))
    ratio = lambda factor: F.col("expected_trips") * F.lit(factor)
    return series.join(before, "purchase_date", "left").select(
        "purchase_date", "trips_sold", "expected_trips",
        F.when(F.col("trips_sold") < ratio(low), "low")
        .when(F.col("trips_sold") > ratio(high), "high").alias("alert"))


def daily_sales_volume(purchases: DataFrame, flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Trips, seats, stays and revenue per day of purchase; unknown days are one group.

    Bookings are summed up per trip before they meet the purchase log.
    """
    by_trip = distinct_flights(flights, ["price"]).select(
        "trip_id", F.lit(1).alias("seats"), F.lit(0).alias("stays"),
        F.col("price").cast("long").alias("ticket_revenue"), F.lit(None).cast("long").alias("stay_revenue"))
    by_trip = by_trip.unionByName(
        distinct_stays(stays, ["check_in_date", "check_out_date", "price"]).select(
            "trip_id", F.lit(0).alias("seats"), F.lit(1).alias("stays"),
            F.lit(None).cast("long").alias("ticket_revenue"),
            stay_total_price("price", stay_nights("check_in_date", "check_out_date"))
            .alias("stay_revenue")))
    measures = ("seats", "stays", "ticket_revenue", "stay_revenue")
    trips = by_trip.groupBy("trip_id").agg(*[F.sum(m).alias(m) for m in measures])
    return trips.join(_purchase_days(purchases), "trip_id", "left").groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(m).cast("long").alias(m) for m in measures])
