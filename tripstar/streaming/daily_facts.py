"""Daily booking facts kept current while bookings stream in.

Each micro-batch (already free of rows seen in earlier batches) is reduced to
mergeable partial aggregates per (day, entity) group: rows, price sum and
count, stay revenue sum and count, breakfasts.  Distinct customers are not
additive, so the distinct (group, customer) pairs are kept as well.

Both tables are stored by month.  A batch reads and replaces only the months in
which it has bookings, and all of them become current at once together with the
batch's number, so a replayed batch counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.dates import stay_nights, stay_total_price
from tripstar.operators.joins import calendar_lookup, lookup
from tripstar.sources.parts import PART, PartStore
from tripstar.sources.store import TableStore, materialize


class DailyFactStream:
    """Incremental (day, entity) fact maintained from a stream of new rows."""

    def __init__(self, spark: SparkSession, root: str, group: Sequence[str],
                 prepare: Callable[[DataFrame], DataFrame],
                 partials: dict[str, Column], finish: Callable[[DataFrame], DataFrame]):
        self.parts = PartStore(TableStore(spark, root))
        self.group = list(group)
        self.prepare = prepare
        self.partials = partials
        self.finish = finish

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Add the bookings of one micro-batch."""
        if not self.parts.is_new(batch_id):
            return
        month = F.coalesce(F.date_format(self.group[0], "yyyy-MM"), F.lit("none"))
        rows = materialize(self.prepare(batch).withColumn(PART, month), "booking-batch")
        months = [r[0] for r in rows.select(PART).distinct().collect()]
        sums = rows.groupBy(*self.group).agg(*[e.alias(n) for n, e in self.partials.items()])
        pairs = rows.where(F.col("customer_id").isNotNull()).select(*self.group, "customer_id")
        stored_sums, stored_pairs = (self.parts.read(t, months) for t in ("sums", "pairs"))
        if stored_sums is not None:
            sums = stored_sums.unionByName(sums).groupBy(*self.group).agg(
                *[F.sum(n).alias(n) for n in self.partials])
        if stored_pairs is not None:
            pairs = stored_pairs.unionByName(pairs)
        self.parts.replace({"sums": sums.withColumn(PART, month),
                            "pairs": pairs.distinct().withColumn(PART, month)}, batch_id)

    def current(self) -> DataFrame:
        """The fact after the last completed batch."""
        sums, pairs = self.parts.read("sums"), self.parts.read("pairs")
        none = F.lit(0).cast("long").alias("customers")
        counted = sums.select(*self.group, *self.partials, none)
        if pairs is not None:
            zero = [F.lit(None).cast(counted.schema[n].dataType).alias(n) for n in self.partials]
            customers = pairs.groupBy(*self.group).agg(F.count(F.lit(1)).alias("customers"))
            counted = counted.unionByName(customers.select(*self.group, *zero, "customers")).groupBy(
                *self.group).agg(*[F.sum(n).alias(n) for n in (*self.partials, "customers")])
        return self.finish(counted)


def flight_fact_stream(spark: SparkSession, root: str, dim_airlines: DataFrame,
                       dim_date: DataFrame) -> DailyFactStream:
    """Daily flight fact: seats, revenue, mean price, customers per day and airline."""
    def prepare(batch: DataFrame) -> DataFrame:
        rows = calendar_lookup(batch, dim_date, "departure_date", "booking_date")
        rows = lookup(rows, dim_airlines, "airline_id", "nk_airline_id",
                      {"airline_key": "sk_airline_id"})
        return rows.select("booking_date", F.col("airline_key").alias("airline_id"),
                           "customer_id", "price")

    def finish(fact: DataFrame) -> DataFrame:
        return fact.select(
            "booking_date", "airline_id", F.col("rows").cast("long").alias("total_bookings"),
            F.when(F.col("priced") > 0, F.col("price_sum")).cast("long").alias("total_revenue"),
            F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced"))
            .cast("double").alias("avg_ticket_price"),
            F.col("customers").cast("long").alias("unique_customers"))

    partials = {"rows": F.count(F.lit(1)), "price_sum": F.sum(F.col("price").cast("long")),
                "priced": F.count("price")}
    return DailyFactStream(spark, root, ["booking_date", "airline_id"], prepare, partials, finish)


def hotel_fact_stream(spark: SparkSession, root: str, dim_hotel: DataFrame,
                      dim_date: DataFrame) -> DailyFactStream:
    """Daily hotel fact: stays, mean price, stay revenue, customers, breakfasts."""
    def prepare(batch: DataFrame) -> DataFrame:
        rows = calendar_lookup(batch, dim_date, "check_in_date", "booking_date")
        rows = calendar_lookup(rows, dim_date, "check_out_date", "checkout_day")
        rows = lookup(rows, dim_hotel, "hotel_id", "nk_hotel_id",
                      {"matched_hotel_id": "nk_hotel_id"})
        revenue = stay_total_price("price", stay_nights("booking_date", "checkout_day"))
        return rows.select("booking_date", F.col("matched_hotel_id").alias("nk_hotel_id"),
                           "customer_id", "price", revenue.alias("stay_revenue"),
                           "breakfast_included")

    def finish(fact: DataFrame) -> DataFrame:
        return fact.select(
            "booking_date", "nk_hotel_id", F.col("rows").cast("long").alias("total_bookings"),
            F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced"))
            .cast("double").alias("avg_room_price"),
            F.when(F.col("revenue_terms") > 0, F.col("revenue_sum")).cast("long")
            .alias("total_revenue"),
            F.col("customers").cast("long").alias("unique_customers"),
            F.col("breakfasts").cast("long").alias("bookings_with_breakfast"))

    partials = {"rows": F.count(F.lit(1)), "price_sum": F.sum(F.col("price").cast("long")),
                "priced": F.count("price"), "revenue_sum": F.sum("stay_revenue"),
                "revenue_terms": F.count("stay_revenue"),
                "breakfasts": F.count_if(F.col("breakfast_included"))}
    return DailyFactStream(spark, root, ["booking_date", "nk_hotel_id"], prepare, partials, finish)
