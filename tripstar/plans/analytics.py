"""Booking analytics over the deduplicated raw bookings.

Every measure counts each distinct booking row once.  Plans are written so
that work scales with the data rather than with the largest group:

* aggregates pre-aggregate per partition before the shuffle, so a customer
  holding a tenth of all seats costs no more than any other key;
* window functions only run over already-aggregated rows whose count per
  partition is bounded by a small domain (days, months, distinct prices),
  never over the raw rows of one customer or route;
* top-k by rank uses a filtered ``rank()`` that Spark turns into a partial
  per-partition limit before the exchange;
* pairwise questions (overlapping stays) are answered with sweep counts over
  per-day start and end totals instead of a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.dates import month_start, stay_nights, stay_total_price
from tripstar.functions.text import normalize_text
from tripstar.operators.dedup import distinct_flights, distinct_stays, spread
from tripstar.operators.joins import exists_in


def _ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def _revenue(price: str = "price") -> Column:
    return F.sum(price).cast("long")


# Airline, route and airport traffic.

def monthly_airline_revenue(bookings: DataFrame) -> DataFrame:
    """Seats and revenue per month and airline with month and grand totals.

    The raw rows are aggregated once per (month, airline); the subtotal levels
    are rolled up from that small result, so the rollup's row expansion never
    touches the raw bookings.
    """
    rows = distinct_flights(bookings, ["airline_id", "departure_date", "price"]) \
        .where(F.col("departure_date").isNotNull())
    base = (rows.groupBy(month_start("departure_date").alias("month"), "airline_id")
            .agg(F.count(F.lit(1)).alias("seats"), F.count("price").alias("priced_seats"),
                 _revenue().alias("revenue")))
    rolled = (base.rollup("month", "airline_id")
              .agg(F.sum("seats").cast("long").alias("seats"),
                   F.sum("priced_seats").cast("long").alias("priced_seats"),
                   F.sum("revenue").cast("long").alias("revenue"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)).cast("int")
    return rolled.select(level.alias("grouping_level"), "month", "airline_id", "seats",
                         "priced_seats", "revenue")


def route_monthly_traffic(bookings: DataFrame) -> DataFrame:
    """Seats, trips and revenue per directed airport pair and month."""
    rows = distinct_flights(bookings, ["airport_src", "airport_dst", "departure_date", "price"])
    rows = rows.where(F.col("departure_date").isNotNull() & F.col("airport_src").isNotNull()
                      & F.col("airport_dst").isNotNull())
    return (rows.groupBy(month_start("departure_date").alias("month"), "airport_src",
                         "airport_dst")
            .agg(F.count(F.lit(1)).alias("seats"),
                 F.count_distinct("trip_id").alias("trips"),
                 _revenue().alias("revenue")))


def top_routes_per_month(route_traffic: DataFrame, top: int = 10) -> DataFrame:
    """Routes ranked by seats within each month; ties share a rank and are kept."""
    by_month = Window.partitionBy("month").orderBy(F.desc("seats"))
    ranked = route_traffic.withColumn("route_rank", F.rank().over(by_month).cast("int"))
    return ranked.where(F.col("route_rank") <= top) \
        .select("month", "airport_src", "airport_dst", "seats", "route_rank")


def airport_daily_movements(bookings: DataFrame) -> DataFrame:
    """Departing and arriving seats per airport and day in one aggregation.

    Each seat contributes a departure row for its origin and an arrival row
    for its destination; one group-by counts both, with no join.
    """
    rows = distinct_flights(bookings, ["airport_src", "airport_dst", "departure_date"]) \
        .where(F.col("departure_date").isNotNull())
    roles = F.explode(F.array(
        F.struct(F.col("airport_src").alias("airport_id"), F.lit(1).alias("dep"),
                 F.lit(0).alias("arr")),
        F.struct(F.col("airport_dst").alias("airport_id"), F.lit(0).alias("dep"),
                 F.lit(1).alias("arr"))))
    moves = rows.select(F.col("departure_date").alias("day"), roles.alias("m")) \
        .select("m.airport_id", "day", "m.dep", "m.arr") \
        .where(F.col("airport_id").isNotNull())
    return (moves.groupBy("airport_id", "day")
            .agg(F.sum("dep").cast("long").alias("departing_seats"),
                 F.sum("arr").cast("long").alias("arriving_seats")))


# Customers.

def customer_travel_summary(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Lifetime flight and hotel activity per customer id, in one aggregation.

    Flight and stay rows are tagged and unioned, then grouped once by
    customer, so no join between the two per-customer results is needed.
    """
    f = distinct_flights(flights, ["customer_id", "departure_date", "price"]) \
        .where(F.col("customer_id").isNotNull())
    s = distinct_stays(stays, ["customer_id", "check_in_date", "check_out_date", "price"]) \
        .where(F.col("customer_id").isNotNull())
    nights = stay_nights("check_in_date", "check_out_date")
    flight_rows = f.select(
        "customer_id", F.lit(1).alias("seat"), F.col("trip_id").alias("flight_trip"),
        F.col("price").cast("long").alias("flight_price"), F.lit(0).alias("stay"),
        F.lit(None).cast("long").alias("nights"), F.lit(None).cast("long").alias("stay_price"),
        F.col("departure_date").alias("travel_date"))
    stay_rows = s.select(
        "customer_id", F.lit(0).alias("seat"), F.lit(None).cast("long").alias("flight_trip"),
        F.lit(None).cast("long").alias("flight_price"), F.lit(1).alias("stay"),
        nights.cast("long").alias("nights"),
        stay_total_price("price", nights).alias("stay_price"),
        F.col("check_in_date").alias("travel_date"))
    both = flight_rows.unionByName(stay_rows)
    return (both.groupBy("customer_id")
            .agg(F.sum("seat").cast("long").alias("flight_seats"),
                 F.count_distinct("flight_trip").alias("flight_trips"),
                 F.coalesce(F.sum("flight_price"), F.lit(0)).cast("long").alias("flight_spend"),
                 F.sum("stay").cast("long").alias("hotel_stays"),
                 F.coalesce(F.sum("nights"), F.lit(0)).cast("long").alias("hotel_nights"),
                 F.coalesce(F.sum("stay_price"), F.lit(0)).cast("long").alias("hotel_spend"),
                 F.min("travel_date").alias("first_travel_date"),
                 F.max("travel_date").alias("last_travel_date")))


def repeat_customer_rate_monthly(bookings: DataFrame) -> DataFrame:
    """Active customers per month and how many of them flew in an earlier month.

    Customer-months are distinct and few per customer (bounded by the number
    of months), so the per-customer window over them stays small even for the
    largest account.
    """
    months = (bookings.where(F.col("customer_id").isNotNull()
                             & F.col("departure_date").isNotNull())
              .select("customer_id", month_start("departure_date").alias("month"))
              .distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = months.withColumn("returning", F.col("month") > first)
    return (tagged.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.count_if("returning").alias("returning_customers"))
            .withColumn("returning_share",
                        _ratio(F.col("returning_customers"), F.col("active_customers"))))


def top_customers_by_bookings(bookings: DataFrame, top: int = 20) -> DataFrame:
    """Customers with the most seats (ties at the boundary kept) and their share."""
    per_customer = (distinct_flights(bookings, ["customer_id"])
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("seats")))
    total = per_customer.agg(F.sum("seats")).scalar()
    ranked = per_customer.withColumn(
        "customer_rank", F.rank().over(Window.orderBy(F.desc("seats"))).cast("int"))
    return (ranked.where(F.col("customer_rank") <= top)
            .select("customer_id", "seats", (F.col("seats") / total).alias("share"),
                    "customer_rank"))


# Trips.

def _flight_trip_ids(stays: DataFrame) -> DataFrame:
    return stays.select("trip_id").distinct()


def package_trips(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Flight trips per month and the share that booked a hotel on the same trip."""
    trips = (flights.where(F.col("departure_date").isNotNull())
             .groupBy("trip_id").agg(F.min("departure_date").alias("first_departure")))
    trips = exists_in(trips, stays, "trip_id", "trip_id", "has_hotel")
    return (trips.groupBy(month_start("first_departure").alias("month"))
            .agg(F.count(F.lit(1)).alias("flight_trips"),
                 F.count_if("has_hotel").alias("trips_with_hotel"))
            .withColumn("hotel_share", _ratio(F.col("trips_with_hotel"), F.col("flight_trips"))))


def trip_itinerary_summary(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """One row per flight trip: legs, seats, travel window, spend, hotel flag.

    The bookings are hash-partitioned by trip once; deduplication, the
    per-trip aggregate (including its distinct leg count) and the join to
    hotel trips all reuse that partitioning.
    """
    rows = spread(flights.select("trip_id", "flight_number", "seat_number", "customer_id",
                                 "departure_date", "price"), "trip_id").distinct()
    trips = (rows.groupBy("trip_id")
             .agg(F.min("customer_id").alias("customer_id"),
                  F.count_distinct("flight_number").alias("legs"),
                  F.count(F.lit(1)).alias("seats"),
                  F.min("departure_date").alias("first_departure"),
                  F.max("departure_date").alias("last_departure"),
                  _revenue().alias("total_price")))
    return exists_in(trips, stays, "trip_id", "trip_id", "has_hotel")


# Hotels.

def _valid_stays(stays: DataFrame, columns: list[str]) -> DataFrame:
    rows = distinct_stays(stays, ["check_in_date", "check_out_date", *columns])
    return rows.where(F.col("check_in_date").isNotNull() & F.col("check_out_date").isNotNull()
                      & (F.col("check_out_date") > F.col("check_in_date")))


def hotel_room_nights_daily(stays: DataFrame) -> DataFrame:
    """Occupied rooms and room revenue per hotel and night.

    Each stay is spread over the nights it covers; the expansion is bounded by
    the stay's length.
    """
    rows = _valid_stays(stays, ["hotel_id", "price"]).where(F.col("hotel_id").isNotNull())
    nights = F.explode(F.sequence(F.col("check_in_date"),
                                  F.date_sub(F.col("check_out_date"), 1)))
    per_night = rows.select("hotel_id", nights.alias("night"), "price")
    return (per_night.groupBy("hotel_id", "night")
            .agg(F.count(F.lit(1)).alias("rooms"), _revenue().alias("room_revenue")))


def _stays_with_hotel(stays: DataFrame, hotel: DataFrame, columns: list[str]) -> DataFrame:
    rows = distinct_stays(stays, ["hotel_id", "check_in_date", *columns]) \
        .where(F.col("check_in_date").isNotNull())
    return rows.join(hotel.select("hotel_id", "city", "country"), "hotel_id", "inner")


def hotel_city_stay_length(stays: DataFrame, hotel: DataFrame) -> DataFrame:
    """Stays and mean stay length per cleaned hotel city and check-in year."""
    rows = _stays_with_hotel(stays, hotel, ["check_out_date"])
    nights = F.when(F.col("check_out_date") > F.col("check_in_date"),
                    stay_nights("check_in_date", "check_out_date"))
    return (rows.groupBy(normalize_text("city").alias("city"),
                         F.year("check_in_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("stays"), F.avg(nights).cast("double").alias("avg_nights")))


def breakfast_uptake_by_country(stays: DataFrame, hotel: DataFrame) -> DataFrame:
    """Share of stays with breakfast per hotel country and check-in year."""
    rows = _stays_with_hotel(stays, hotel, ["breakfast_included"])
    flag = F.col("breakfast_included")
    out = (rows.groupBy("country", F.year("check_in_date").alias("year"))
           .agg(F.count(F.lit(1)).alias("bookings"),
                F.count_if(flag).alias("with_breakfast"),
                F.count_if(~flag).alias("without_breakfast"),
                F.count_if(flag.isNull()).alias("unknown_breakfast")))
    return out.withColumn("uptake", _ratio(F.col("with_breakfast"),
                                           F.col("with_breakfast") + F.col("without_breakfast")))


def overlapping_hotel_stays(stays: DataFrame) -> DataFrame:
    """Per customer, overlapping pairs of stays and their shared nights.

    Stays become start and end counts per (customer, day); a running sum over
    each customer's event days gives how many stays are open at each point.
    Pairs starting together add C(starts, 2), a start joining open stays adds
    starts x open, and shared nights add C(open, 2) per night.  Rows per
    customer are bounded by distinct days, so the largest account is no
    harder than any other and no pair is ever materialized.
    """
    rows = _valid_stays(stays, ["customer_id"]).where(F.col("customer_id").isNotNull())
    events = rows.select("customer_id", F.explode(F.array(
        F.struct(F.col("check_in_date").alias("day"), F.lit(1).alias("starts"),
                 F.lit(0).alias("ends")),
        F.struct(F.col("check_out_date").alias("day"), F.lit(0).alias("starts"),
                 F.lit(1).alias("ends")))).alias("e")).select("customer_id", "e.*")
    per_day = events.groupBy("customer_id", "day").agg(
        F.sum("starts").cast("long").alias("starts"), F.sum("ends").cast("long").alias("ends"))
    ordered = Window.partitionBy("customer_id").orderBy("day")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started_before = F.sum("starts").over(running) - F.col("starts")
    ended_by = F.sum("ends").over(running)
    open_after = F.sum(F.col("starts") - F.col("ends")).over(running)
    gap = F.datediff(F.lead("day").over(ordered), F.col("day"))
    swept = per_day.select(
        "customer_id",
        (F.col("starts") * (F.col("starts") - 1) / 2
         + F.col("starts") * (started_before - ended_by)).alias("pairs"),
        (open_after * (open_after - 1) / 2 * F.coalesce(gap, F.lit(0))).alias("shared"))
    return (swept.groupBy("customer_id")
            .agg(F.sum("pairs").cast("long").alias("overlapping_pairs"),
                 F.sum("shared").cast("long").alias("overlap_nights"))
            .where(F.col("overlapping_pairs") > 0))


# Prices and classes.

def travel_class_mix_by_airline(bookings: DataFrame) -> DataFrame:
    """Seat share per cleaned travel class within each airline and year."""
    rows = distinct_flights(bookings, ["airline_id", "departure_date", "travel_class"]) \
        .where(F.col("departure_date").isNotNull())
    counts = (rows.groupBy("airline_id", F.year("departure_date").alias("year"),
                           normalize_text("travel_class").alias("travel_class"))
              .agg(F.count(F.lit(1)).alias("seats")))
    total = F.sum("seats").over(Window.partitionBy("airline_id", "year"))
    return counts.withColumn("share", F.col("seats") / total)


def ticket_price_percentiles(bookings: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per airline and year.

    Seats are first counted per distinct price; the cumulative count runs over
    distinct prices only, so the largest airline needs no sort of its seats.
    """
    rows = distinct_flights(bookings, ["airline_id", "departure_date", "price"]) \
        .where(F.col("price").isNotNull() & F.col("departure_date").isNotNull())
    per_price = (rows.groupBy("airline_id", F.year("departure_date").alias("year"), "price")
                 .agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy("airline_id", "year")
    cumulative = F.sum("n").over(group.orderBy("price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    ranked = per_price.withColumn("cum", cumulative).withColumn("total", F.sum("n").over(group))

    def nearest_rank(p: float) -> Column:
        return F.min(F.when(F.col("cum") >= F.lit(p) * F.col("total"), F.col("price")))

    return (ranked.groupBy("airline_id", "year")
            .agg(F.sum("n").cast("long").alias("priced_seats"),
                 nearest_rank(0.5).cast("int").alias("median_price"),
                 nearest_rank(0.9).cast("int").alias("p90_price")))


def approx_ticket_price_quantiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per directed route from mergeable sketches.

    ``percentile_approx`` keeps a bounded quantile sketch per route and
    partition and merges them, with rank error at most n / accuracy.
    """
    rows = distinct_flights(bookings, ["airport_src", "airport_dst", "price"]).where(
        F.col("price").isNotNull() & F.col("airport_src").isNotNull()
        & F.col("airport_dst").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("airport_src", "airport_dst").agg(
        F.count(F.lit(1)).alias("priced_seats"), q.alias("q"))
    return out.select("airport_src", "airport_dst", "priced_seats",
                      F.col("q")[0].cast("int").alias("q25"),
                      F.col("q")[1].cast("int").alias("q50"),
                      F.col("q")[2].cast("int").alias("q75"))


def approx_daily_unique_customers(bookings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per day from mergeable HLL sketches, with exact seats.

    ``hll_sketch_agg`` (Apache DataSketches) keeps exact hashed coupons while
    a day has few customers and switches to a 2^lg_config_k-bucket HLL
    sketch (relative standard error about 1.04 / sqrt(2^lg_config_k), 0.8% by
    default) when it grows.  Sketches merge across partitions, so no
    (day, customer) pairs are ever shuffled.
    """
    rows = distinct_flights(bookings, ["customer_id", "departure_date"]).where(
        F.col("customer_id").isNotNull() & F.col("departure_date").isNotNull())
    sketches = rows.groupBy(F.col("departure_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"),
        F.count(F.lit(1)).alias("seats"))
    return sketches.select("day", F.hll_sketch_estimate("sketch").cast("long")
                           .alias("approx_customers"), "seats")


def ticket_price_outliers(bookings: DataFrame, min_seats: int = 30,
                          threshold: float = 3.0) -> DataFrame:
    """Seats priced more than ``threshold`` deviations from their route-class mean.

    Group statistics come from one partial/final aggregate and are joined
    back on the group key; the planner broadcasts them while small and AQE
    splits a dominant route on the seat side otherwise.
    """
    rows = distinct_flights(bookings, ["airport_src", "airport_dst", "travel_class", "price"])
    rows = rows.where(F.col("price").isNotNull() & F.col("airport_src").isNotNull()
                      & F.col("airport_dst").isNotNull() & F.col("travel_class").isNotNull())
    rows = rows.withColumn("fare_class", normalize_text("travel_class"))
    key = ["airport_src", "airport_dst", "fare_class"]
    stats = (rows.groupBy(*key)
             .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("group_mean"),
                  F.stddev_pop("price").alias("deviation"))
             .where((F.col("n") >= min_seats) & (F.col("deviation") > 0)))
    joined = rows.join(stats, key, "inner")
    z = (F.col("price") - F.col("group_mean")) / F.col("deviation")
    return (joined.where(F.abs(F.col("price") - F.col("group_mean"))
                         > F.lit(threshold) * F.col("deviation"))
            .select("trip_id", "flight_number", "seat_number", "price",
                    F.col("group_mean").cast("double").alias("group_mean"),
                    z.cast("double").alias("z")))


# Time series.

def daily_revenue_running_total(bookings: DataFrame) -> DataFrame:
    """Daily revenue per airline with its running total within the year."""
    rows = distinct_flights(bookings, ["airline_id", "departure_date", "price"]).where(
        F.col("departure_date").isNotNull() & F.col("airline_id").isNotNull())
    daily = rows.groupBy("airline_id", F.col("departure_date").alias("day")).agg(
        F.coalesce(_revenue(), F.lit(0)).cast("long").alias("revenue"))
    year_window = (Window.partitionBy("airline_id", F.year("day")).orderBy("day")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("year_to_date", F.sum("revenue").over(year_window).cast("long"))


def weekly_booking_volume_yoy(bookings: DataFrame) -> DataFrame:
    """Seats per ISO week against the same ISO week one ISO year earlier."""
    rows = distinct_flights(bookings, ["departure_date"]).where(
        F.col("departure_date").isNotNull())
    weekly = rows.groupBy(
        F.expr("extract(YEAROFWEEK FROM departure_date)").cast("int").alias("iso_year"),
        F.weekofyear("departure_date").cast("int").alias("iso_week"),
    ).agg(F.count(F.lit(1)).alias("seats"))
    prior = weekly.select((F.col("iso_year") + 1).alias("iso_year"), "iso_week",
                          F.col("seats").alias("prior_year_seats"))
    joined = weekly.join(prior, ["iso_year", "iso_week"], "left")
    return joined.select("iso_year", "iso_week", "seats", "prior_year_seats",
                         (F.col("seats") / F.col("prior_year_seats") - 1).alias("change"))


def seat_double_bookings(bookings: DataFrame) -> DataFrame:
    """Seats on one flight and day held by two or more trips."""
    seat = ("flight_number", "departure_date", "seat_number")
    rows = spread(bookings.select(*seat, "trip_id"), *seat).where(F.col("departure_date").isNotNull())
    return (rows.groupBy(*seat)
            .agg(F.count_distinct("trip_id").alias("trips"),
                 F.min("trip_id").alias("min_trip_id"), F.max("trip_id").alias("max_trip_id"))
            .where(F.col("trips") >= 2))


def airline_market_share_monthly(bookings: DataFrame) -> DataFrame:
    """Each airline's seats and revenue per departure month and its share of the month.

    Shares come from a window over the month's airline rows, already one row
    per airline, so the window is bounded by the number of airlines.
    """
    rows = distinct_flights(bookings, ["airline_id", "departure_date", "price"]) \
        .where(F.col("departure_date").isNotNull())
    monthly = rows.groupBy(month_start("departure_date").alias("month"), "airline_id").agg(
        F.count(F.lit(1)).alias("seats"), _revenue().alias("revenue"))
    month = Window.partitionBy("month")
    return monthly.select(
        "month", "airline_id", "seats", "revenue",
        (F.col("seats") / F.sum("seats").over(month)).alias("seat_share"),
        _ratio(F.col("revenue"), F.sum("revenue").over(month)).alias("revenue_share"))


def customer_cohort_activity(bookings: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first departure, followed over time.

    Seats and spend are first reduced to one row per customer and month, so the
    per-customer window that finds the first month holds at most one row per
    month, whatever the size of the account.
    """
    rows = distinct_flights(bookings, ["customer_id", "departure_date", "price"]).where(
        F.col("customer_id").isNotNull() & F.col("departure_date").isNotNull())
    per_month = rows.groupBy("customer_id", month_start("departure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("seats"), F.sum(F.col("price").cast("long")).alias("spend"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = per_month.withColumn("cohort_month", cohort)
    since = (F.year("month") - F.year("cohort_month")) * 12 \
        + F.month("month") - F.month("cohort_month")
    return (tagged.groupBy("cohort_month", "month")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.sum("seats").cast("long").alias("seats"),
                 F.sum("spend").cast("long").alias("spend"))
            .withColumn("months_since_first", since.cast("int")))
