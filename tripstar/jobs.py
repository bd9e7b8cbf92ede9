"""Runnable jobs: each reads the raw tables of a landing folder and returns
its result as a DataFrame.

Every job takes ``(spark, source_dir)`` plus optional parameters.  Jobs that
build a warehouse table also publish it (replacing the previous version) in
the session's table store and return the published contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.quality import ChecksFailed, failed_checks
from tripstar.functions.text import normalize_text
from tripstar.operators import sampling
from tripstar.operators.dedup import FLIGHT_KEY, distinct_flights
from tripstar.plans import (
    analytics, checks, forecast, network, profiling, recommendations, refresh, reports, sales,
    segments,
)
from tripstar.plans import history as hist
from tripstar.plans.warehouse import DIMENSIONS, FACTS, StarSchema
from tripstar.schemas import RAW_TABLES, SCHEMAS, SOURCE_TABLES
from tripstar.sources import jdbc, staging
from tripstar.sources.audit import RunAudit
from tripstar.sources.landing import extract_tables
from tripstar.sources.store import TableStore, materialize, new_version, warehouse_root
from tripstar.sources.tables import Sources, read_table, table_path
from tripstar.streaming import daily_facts
from tripstar.streaming.ingest import (
    foreach_batch, ingest_deduplicated, read_stream, run_to_completion, single_file_stream_path,
)
from tripstar.streaming.upserts import RANGE, FeedUpsert

AsOf = dt.datetime | str | None


def _warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, f"{warehouse_root(spark, source_dir)}/warehouse")


def _publish(spark: SparkSession, source_dir: str, table: str, as_of: AsOf) -> DataFrame:
    star = StarSchema.from_folder(spark, source_dir, as_of)
    return _warehouse(spark, source_dir).publish_one(star.table(table), table)


# Dimensions and facts; each replaces its published table.

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar seed loaded as the date dimension."""
    return _publish(spark, source_dir, "dim_date", None)


def dim_aircrafts(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Aircraft dimension (Type 1)."""
    return _publish(spark, source_dir, "dim_aircrafts", as_of)


def dim_airlines(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Airline dimension (Type 1)."""
    return _publish(spark, source_dir, "dim_airlines", as_of)


def dim_airports(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Airport dimension (Type 1)."""
    return _publish(spark, source_dir, "dim_airports", as_of)


def dim_customers(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current-state customer dimension."""
    return _publish(spark, source_dir, "dim_customers", as_of)


def dim_hotel(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current-state hotel dimension."""
    return _publish(spark, source_dir, "dim_hotel", as_of)


def fact_flight_bookings(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per-seat flight booking fact."""
    return _publish(spark, source_dir, "fact_flight_bookings", as_of)


def fact_hotel_bookings(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per-stay hotel booking fact."""
    return _publish(spark, source_dir, "fact_hotel_bookings", as_of)


def fact_daily_flight_bookings(spark: SparkSession, source_dir: str,
                               as_of: AsOf = None) -> DataFrame:
    """Daily flight fact per departure day and airline."""
    return _publish(spark, source_dir, "fact_daily_flight_bookings", as_of)


def fact_daily_hotel_bookings(spark: SparkSession, source_dir: str,
                              as_of: AsOf = None) -> DataFrame:
    """Daily hotel fact per check-in day and hotel."""
    return _publish(spark, source_dir, "fact_daily_hotel_bookings", as_of)


# Reports of the tracking goals.

def daily_hotel_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average room price per check-in day and hotel name, in date order."""
    star = StarSchema.from_folder(spark, source_dir)
    return reports.daily_hotel_avg_price_from_bookings(star.tables["hotel_bookings"],
                                                       star.dim_hotel, star.dim_date)


def daily_booking_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight and hotel bookings per calendar day."""
    star = StarSchema.from_folder(spark, source_dir)
    return reports.daily_booking_volume(star.fact_daily_flight_bookings,
                                        star.fact_daily_hotel_bookings)


def daily_booking_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight and hotel bookings and revenue per calendar day."""
    star = StarSchema.from_folder(spark, source_dir)
    return reports.daily_booking_revenue(star.fact_daily_flight_bookings,
                                         star.fact_daily_hotel_bookings)


def ticket_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean ticket price per departure day across airlines."""
    star = StarSchema.from_folder(spark, source_dir)
    return reports.ticket_price_trend(star.tables["flight_bookings"], star.dim_date)


# Booking analytics.

def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def monthly_airline_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats and revenue per month and airline with subtotals and a grand total."""
    return analytics.monthly_airline_revenue(_sources(spark, source_dir).flight_bookings)


def route_monthly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats, trips and revenue per directed route and month."""
    return analytics.route_monthly_traffic(_sources(spark, source_dir).flight_bookings)


def top_routes_per_month(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The busiest routes of each month by seats, ties kept."""
    traffic = analytics.route_monthly_traffic(_sources(spark, source_dir).flight_bookings)
    return analytics.top_routes_per_month(traffic, top)


def airport_daily_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departing and arriving seats per airport and day."""
    return analytics.airport_daily_movements(_sources(spark, source_dir).flight_bookings)


def customer_travel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime flights and stays per customer."""
    src = _sources(spark, source_dir)
    return analytics.customer_travel_summary(src.flight_bookings, src.hotel_bookings)


def repeat_customer_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active flying customers and the share who flew before."""
    return analytics.repeat_customer_rate_monthly(_sources(spark, source_dir).flight_bookings)


def package_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flight trips and the share with a hotel on the same trip."""
    src = _sources(spark, source_dir)
    return analytics.package_trips(src.flight_bookings, src.hotel_bookings)


def hotel_room_nights_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupied rooms and room revenue per hotel and night."""
    return analytics.hotel_room_nights_daily(_sources(spark, source_dir).hotel_bookings)


def hotel_city_stay_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays and mean length per hotel city and check-in year."""
    src = _sources(spark, source_dir)
    return analytics.hotel_city_stay_length(src.hotel_bookings, src.hotel)


def breakfast_uptake_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breakfast share per hotel country and check-in year."""
    src = _sources(spark, source_dir)
    return analytics.breakfast_uptake_by_country(src.hotel_bookings, src.hotel)


def trip_itinerary_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per flight trip with legs, seats, window, spend and hotel flag."""
    src = _sources(spark, source_dir)
    return analytics.trip_itinerary_summary(src.flight_bookings, src.hotel_bookings)


def travel_class_mix_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seat share per cleaned travel class, airline and year."""
    return analytics.travel_class_mix_by_airline(_sources(spark, source_dir).flight_bookings)


def ticket_price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile ticket price per airline and year."""
    return analytics.ticket_price_percentiles(_sources(spark, source_dir).flight_bookings)


def approx_ticket_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price quartiles per route."""
    return analytics.approx_ticket_price_quantiles(_sources(spark, source_dir).flight_bookings)


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct flying customers per day."""
    return analytics.approx_daily_unique_customers(_sources(spark, source_dir).flight_bookings)


def seat_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats sold to several trips on one flight and day."""
    return analytics.seat_double_bookings(_sources(spark, source_dir).flight_bookings)


def overlapping_hotel_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with overlapping stays: pair count and shared nights."""
    return analytics.overlapping_hotel_stays(_sources(spark, source_dir).hotel_bookings)


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily airline revenue with its year-to-date total."""
    return analytics.daily_revenue_running_total(_sources(spark, source_dir).flight_bookings)


def weekly_booking_volume_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats per ISO week against the previous ISO year."""
    return analytics.weekly_booking_volume_yoy(_sources(spark, source_dir).flight_bookings)


def top_customers_by_bookings(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The customers with most seats and their share of all seats."""
    return analytics.top_customers_by_bookings(_sources(spark, source_dir).flight_bookings, top)


def airline_market_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline seats and revenue per month with their shares of the month."""
    return analytics.airline_market_share_monthly(_sources(spark, source_dir).flight_bookings)


def customer_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by first departure month, followed over later months."""
    return analytics.customer_cohort_activity(_sources(spark, source_dir).flight_bookings)


def ticket_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats priced far from their route and class mean."""
    return analytics.ticket_price_outliers(_sources(spark, source_dir).flight_bookings)


# Sales by the time of purchase, and routes.

def booking_lead_time_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How early the seats of each departure month are bought, and at what price."""
    src = _sources(spark, source_dir)
    return sales.booking_lead_time_curve(src.flight_bookings, src.trip_purchases)


def sales_volume_alerts(spark: SparkSession, source_dir: str, weeks: int = 8, low: float = 0.5,
                        high: float = 2.0) -> DataFrame:
    """Days on which far fewer or more trips were sold than on the same weekday before."""
    return sales.sales_volume_alerts(_sources(spark, source_dir).trip_purchases, weeks, low, high)


def daily_sales_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, seats, stays and their value per day of purchase."""
    src = _sources(spark, source_dir)
    return sales.daily_sales_volume(src.trip_purchases, src.flight_bookings, src.hotel_bookings)


def direct_route_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport pairs that customers travel only by connecting flights."""
    return network.direct_route_candidates(_sources(spark, source_dir).flight_bookings)


# Profiles of the raw tables.

def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts per column of the ten raw tables."""
    src = _sources(spark, source_dir)
    return profiling.raw_null_profile({name: src[name] for name in RAW_TABLES})


def booking_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight booking keys delivered on several rows."""
    return profiling.booking_key_duplicates(_sources(spark, source_dir).flight_bookings)


def booking_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking references without a lookup row, per column."""
    src = _sources(spark, source_dir)
    return profiling.booking_orphan_references({name: src[name] for name in SOURCE_TABLES})


def dedupe_hotel_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel bookings with re-delivered rows collapsed."""
    return profiling.dedupe_hotel_bookings(_sources(spark, source_dir).hotel_bookings)


def customer_country_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country spellings differing only in case or spacing."""
    return profiling.customer_country_variants(_sources(spark, source_dir).customers)


def calendar_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking dates missing from the calendar, per column and month."""
    src = _sources(spark, source_dir)
    return profiling.calendar_coverage_gaps(src.flight_bookings, src.hotel_bookings,
                                            src.calendar_days)


def shared_dimension_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel and airport names held by several ids."""
    src = _sources(spark, source_dir)
    return profiling.shared_dimension_names(src.hotel, src.airports)


# History.

def _histories(spark: SparkSession, source_dir: str) -> TableStore:
    """Histories of the monthly runs; the nightly refresh keeps its own."""
    return TableStore(spark, f"{warehouse_root(spark, source_dir)}/monthly_history")


def dim_customer_snapshot(spark: SparkSession, source_dir: str,
                          runs: list[dt.datetime] | None = None) -> DataFrame:
    """Customer Type 2 history after the monthly snapshot runs (or the given ones).

    The history is stored; only runs after its newest version are applied.
    """
    src = _sources(spark, source_dir)
    return hist.run_pending(
        _histories(spark, source_dir), "dim_customer_snapshot", runs or hist.monthly_runs(),
        lambda due, opened: hist.customer_snapshot(src.customers, src.customer_updates, due, opened))


def dim_hotel_snapshot(spark: SparkSession, source_dir: str,
                       runs: list[dt.datetime] | None = None) -> DataFrame:
    """Hotel Type 2 history, stored and extended like that of customers."""
    src = _sources(spark, source_dir)
    return hist.run_pending(
        _histories(spark, source_dir), "dim_hotel_snapshot", runs or hist.monthly_runs(),
        lambda due, opened: hist.hotel_snapshot(src.hotel, src.hotel_updates, due, opened))


def customer_state_as_of(spark: SparkSession, source_dir: str,
                         as_of: AsOf = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Every customer's record as it stood at ``as_of``."""
    src = _sources(spark, source_dir)
    return hist.customer_state_as_of(src.customers, src.customer_updates, as_of)


def customer_country_at_departure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seat with the customer's country on the departure day."""
    src = _sources(spark, source_dir)
    return hist.customer_country_at_departure(src.flight_bookings, src.customers,
                                              src.customer_updates)


def _stream_state_dir(spark: SparkSession, source_dir: str, name: str,
                      state_dir: str | None) -> str:
    """Where a stream keeps its progress: a later call resumes from there."""
    return state_dir or f"{warehouse_root(spark, source_dir)}/streams/{name}"


def _landing_path(source_dir: str, table: str, landing_path: str | None) -> str:
    return landing_path or single_file_stream_path(table_path(source_dir, table))


def _ingest_feed(spark: SparkSession, source_dir: str, table: str, key: list[str],
                 state_dir: str, max_files_per_trigger: int | None = None,
                 landing_path: str | None = None) -> DataFrame:
    stream = read_stream(spark, _landing_path(source_dir, table, landing_path),
                         SCHEMAS[table], max_files_per_trigger)
    run_to_completion(ingest_deduplicated(stream, key, f"{state_dir}/{table}",
                                          f"{state_dir}/_checkpoints/{table}"))
    return spark.read.schema(SCHEMAS[table]).parquet(f"{state_dir}/{table}")


def customer_change_history(spark: SparkSession, source_dir: str,
                            state_dir: str | None = None, landing_path: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time customer history; the feed is ingested as a stream first."""
    state = _stream_state_dir(spark, source_dir, "customer_updates", state_dir)
    feed = _ingest_feed(spark, source_dir, "customer_updates", ["customer_id", "changed_at"], state,
                        max_files_per_trigger, landing_path)
    return hist.customer_change_history(_sources(spark, source_dir).customers, feed)


def hotel_change_history(spark: SparkSession, source_dir: str,
                         state_dir: str | None = None, landing_path: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time hotel history; the feed is ingested as a stream first."""
    state = _stream_state_dir(spark, source_dir, "hotel_updates", state_dir)
    feed = _ingest_feed(spark, source_dir, "hotel_updates", ["hotel_id", "changed_at"], state,
                        max_files_per_trigger, landing_path)
    return hist.hotel_change_history(_sources(spark, source_dir).hotel, feed)


def _merge_feed(spark: SparkSession, source_dir: str, table: str, key: str, columns: list[str],
                state_dir: str | None, landing_path: str | None,
                max_files_per_trigger: int | None, key_range: int) -> DataFrame:
    feed = f"{table.rstrip('s')}_updates"
    state = _stream_state_dir(spark, source_dir, f"{table}-merge", state_dir)
    target = FeedUpsert(TableStore(spark, f"{state}/tables"), table, key, columns, key_range)
    target.start_from(read_table(spark, source_dir, table))
    stream = read_stream(spark, _landing_path(source_dir, feed, landing_path), SCHEMAS[feed],
                         max_files_per_trigger)
    run_to_completion(foreach_batch(stream, target.merge, f"{state}/_checkpoints/{feed}"))
    return target.current()


def customer_feed_upsert(spark: SparkSession, source_dir: str,
                         state_dir: str | None = None, landing_path: str | None = None,
                         max_files_per_trigger: int | None = None,
                         key_range: int = RANGE) -> DataFrame:
    """Customers with the change feed merged in by key, latest change winning.

    The merged table is stored in ranges of ``key_range`` ids, and each batch of the
    feed rewrites only the ranges that it changes.  A later call goes on from there.
    """
    return _merge_feed(spark, source_dir, "customers", "customer_id", hist.CUSTOMER_FIELDS,
                       state_dir, landing_path, max_files_per_trigger, key_range)


def hotel_feed_upsert(spark: SparkSession, source_dir: str,
                      state_dir: str | None = None, landing_path: str | None = None,
                      max_files_per_trigger: int | None = None,
                      key_range: int = RANGE) -> DataFrame:
    """Hotels with the change feed merged in by key, stored like customers."""
    return _merge_feed(spark, source_dir, "hotel", "hotel_id", hist.HOTEL_FIELDS,
                       state_dir, landing_path, max_files_per_trigger, key_range)


def late_update_quarantine(spark: SparkSession, source_dir: str,
                           max_delay: dt.timedelta = dt.timedelta(hours=24),
                           state_dir: str | None = None) -> DataFrame:
    """Feed rows that arrived more than ``max_delay`` late, set aside.

    Each feed is read as a stream; late rows go to the quarantine table and
    on-time rows to the accepted feed, both deduplicated across batches.
    """
    state = _stream_state_dir(
        spark, source_dir, f"quarantine-{max_delay.total_seconds():.0f}s", state_dir)
    quarantined = []
    for table, entity in (("customer_updates", "customer_id"), ("hotel_updates", "hotel_id")):
        stream = read_stream(spark, single_file_stream_path(table_path(source_dir, table)),
                             SCHEMAS[table])
        late = hist.late_rows(stream, table, entity, max_delay)
        on_time = stream.where(~hist.is_late(max_delay))
        run_to_completion(ingest_deduplicated(
            late, ["feed", "entity_id", "changed_at"], f"{state}/quarantine/{table}",
            f"{state}/_checkpoints/quarantine-{table}"))
        run_to_completion(ingest_deduplicated(
            on_time, [entity, "changed_at"], f"{state}/accepted/{table}",
            f"{state}/_checkpoints/accepted-{table}"))
        quarantined.append(spark.read.parquet(f"{state}/quarantine/{table}"))
    return quarantined[0].unionByName(quarantined[1])


def flight_bookings_stream_ingest(spark: SparkSession, source_dir: str,
                                  state_dir: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  landing_path: str | None = None) -> DataFrame:
    """Landed flight bookings streamed into a deduplicated staging table.

    Give the same ``state_dir`` to resume after a stop from saved progress.
    """
    state = _stream_state_dir(spark, source_dir, "flight_bookings", state_dir)
    return _ingest_feed(spark, source_dir, "flight_bookings",
                        ["trip_id", "flight_number", "seat_number"], state, max_files_per_trigger,
                        landing_path)


def _daily_stream(spark: SparkSession, source_dir: str, table: str, key: list[str],
                  make_fact, state_dir: str | None, max_files_per_trigger: int | None,
                  landing_path: str | None):
    state = _stream_state_dir(spark, source_dir, f"daily-{table}", state_dir)
    fact = make_fact(f"{state}/fact_state")
    stream = read_stream(spark, _landing_path(source_dir, table, landing_path),
                         SCHEMAS[table], max_files_per_trigger).dropDuplicates(key)
    run_to_completion(foreach_batch(stream, fact.handle, f"{state}/_checkpoints/{table}"))
    return fact.current()


def streaming_daily_flight_bookings(spark: SparkSession, source_dir: str,
                                    state_dir: str | None = None,
                                    max_files_per_trigger: int | None = None,
                                    landing_path: str | None = None) -> DataFrame:
    """Daily flight fact kept current from a stream of bookings."""
    star = StarSchema.from_folder(spark, source_dir)
    return _daily_stream(
        spark, source_dir, "flight_bookings", ["trip_id", "flight_number", "seat_number"],
        lambda root: daily_facts.flight_fact_stream(spark, root, star.dim_airlines, star.dim_date),
        state_dir, max_files_per_trigger, landing_path)


def streaming_daily_hotel_bookings(spark: SparkSession, source_dir: str,
                                   state_dir: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   landing_path: str | None = None) -> DataFrame:
    """Daily hotel fact kept current from a stream of bookings."""
    star = StarSchema.from_folder(spark, source_dir)
    return _daily_stream(
        spark, source_dir, "hotel_bookings", ["trip_id"],
        lambda root: daily_facts.hotel_fact_stream(spark, root, star.dim_hotel, star.dim_date),
        state_dir, max_files_per_trigger, landing_path)


# Extract, load, checks and the nightly refresh.

def _source_reader(spark: SparkSession, source_dir: str):
    return lambda table: read_table(spark, source_dir, table)


def extract_source_tables(spark: SparkSession, source_dir: str,
                          landing_root: str | None = None) -> DataFrame:
    """Land the seven source tables as CSV folders with an audit row each."""
    root = landing_root or f"{warehouse_root(spark, source_dir)}/landing"
    audit = RunAudit(spark, f"{root}/_audit", new_version())
    counts = extract_tables(spark, _source_reader(spark, source_dir), root, audit)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_extracted bigint")


def load_staging_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the sources, then load them into staging all or none."""
    root = root or warehouse_root(spark, source_dir)
    audit = RunAudit(spark, f"{root}/_audit", new_version())
    extract_tables(spark, _source_reader(spark, source_dir), f"{root}/landing", audit)
    load = staging.load_staging(spark, f"{root}/landing", TableStore(spark, f"{root}/staging"), audit)
    rows = [(t, load.rows_read[t], load.rows_loaded[t], load.published) for t in SOURCE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_loaded bigint, "
                                       "published boolean")


def load_with_rejects(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load all bookings that meet the staging constraints and report the others.

    Returns one row for each booking set aside and constraint it breaks.
    """
    root = root or warehouse_root(spark, source_dir)
    audit = RunAudit(spark, f"{root}/_audit", new_version())
    extract_tables(spark, _source_reader(spark, source_dir), f"{root}/landing", audit)
    load = staging.load_with_rejects(spark, f"{root}/landing", TableStore(spark, f"{root}/staging"), audit)
    if not load.published:
        raise ChecksFailed(failed_checks(load.report))
    return load.rejects


def jdbc_source_extract(spark: SparkSession, source_dir: str, url: str | None = None,
                        num_partitions: int = 8) -> DataFrame:
    """Read every source table over JDBC by key ranges and compare with the source.

    Without a ``url`` the tables are first copied into an embedded in-memory
    database visible only to this process.
    """
    if url is None:
        url = f"jdbc:derby:memory:{new_version()};create=true"
        for table in SOURCE_TABLES:
            jdbc.write_table(read_table(spark, source_dir, table), url, table)
    parts = []
    for table in SOURCE_TABLES:
        source = read_table(spark, source_dir, table)
        back = jdbc.read_table(spark, url, table, num_partitions)
        read_rows = back.agg(F.count(F.lit(1)).alias("rows_read"))
        parts.append(read_rows.crossJoin(jdbc.same_multiset(source, back))
                     .select(F.lit(table).alias("table_name"), "rows_read",
                             F.col("matches").alias("matches_source")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def staging_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 28 staging constraints checked on the source tables."""
    src = _sources(spark, source_dir)
    return checks.staging_checks({name: src[name] for name in SOURCE_TABLES})


def warehouse_quality_report(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                             report_only: bool = True) -> DataFrame:
    """Build the marts as unpublished versions, run the 66 checks, then publish.

    With ``report_only`` false a failed check stops the run and nothing is
    published.
    """
    star = StarSchema.with_distinct_bookings(_sources(spark, source_dir), as_of)
    store = _warehouse(spark, source_dir)
    observed = {name: checks.observe_nulls(star.table(name), name)
                for name in (*DIMENSIONS, *FACTS)}
    versions = store.write_versions({name: df for name, (df, _) in observed.items()})
    candidates = {name: store.read_version(name, v) for name, v in versions.items()}
    nulls = {name: obs for name, (_, obs) in observed.items()}
    report = store.publish_one(checks.warehouse_checks(candidates, nulls),
                               "warehouse_quality_report")
    failed = failed_checks(report)
    if failed and not report_only:
        raise ChecksFailed(failed)
    store.switch(versions)
    return report


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def refresh_warehouse(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
                      report_only: bool = True, refused: str = "set_aside",
                      root: str | None = None) -> DataFrame:
    """The nightly job end to end; returns one row per published table.

    Each source folder has its own warehouse and history unless ``root`` is given.
    ``as_of`` defaults to the current second, so a rerun later the same day is a new
    snapshot run.  By default, bookings that break a staging constraint are set aside
    and failed warehouse checks are reported (see ``plans.refresh`` for the choices).
    """
    result = refresh.refresh_warehouse(
        spark, _source_reader(spark, source_dir), root or warehouse_root(spark, source_dir),
        as_of or _now(), report_only, refused)
    return refresh.refresh_summary(spark, result)


def refresh_from_database(spark: SparkSession, url: str, calendar_csv: str, root: str,
                          database: str, as_of: dt.datetime | None = None,
                          report_only: bool = False, refused: str = "stop",
                          properties: dict[str, str] | None = None) -> DataFrame:
    """The nightly job with a relational database as its source.

    Reads the seven source tables over JDBC from ``url`` and the calendar from
    ``calendar_csv``, runs all stages under ``root`` and publishes every table as a view
    of the catalog's ``database``.  Returns one row per dimension and fact with the rows
    that a query by name finds and the checks that fail on it.
    """
    reader = refresh.database_reader(spark, url, calendar_csv, properties=properties)
    result = refresh.refresh_warehouse(spark, reader, root, as_of or _now(), report_only, refused)
    refresh.publish_to_analysts(TableStore(spark, f"{root}/warehouse"), database)
    return refresh.published_tables(spark, result, database)


# The route network.

def airport_hops_from_hub(spark: SparkSession, source_dir: str, origin: int | None = None) -> DataFrame:
    """Fewest flight legs from the busiest departure airport to every airport."""
    return network.airport_hops_from_hub(_sources(spark, source_dir).flight_bookings, origin)


def airport_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport importance from seat-weighted booked routes."""
    return network.airport_pagerank(_sources(spark, source_dir).flight_bookings)


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected parts of the undirected booked route network."""
    src = _sources(spark, source_dir)
    return network.route_network_components(src.airports, src.flight_bookings)


# Sampling and models.

def class_stratified_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                            seed: int = 20240101) -> DataFrame:
    """A seeded sample of ``fraction`` of the seats of each cleaned travel class."""
    seats = distinct_flights(_sources(spark, source_dir).flight_bookings)
    seats = seats.withColumn("stratum", normalize_text("travel_class"))
    drawn = sampling.stratified_sample(seats, "stratum", list(FLIGHT_KEY), fraction, seed)
    return drawn.select("stratum", *SCHEMAS["flight_bookings"].fieldNames())


def customer_segments(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Customers clustered by travel behaviour."""
    src = _sources(spark, source_dir)
    return segments.customer_segments(src.flight_bookings, src.hotel_bookings, src.customers,
                                      k, seed)


def hotel_recommendations(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` hotels for every customer that they have not stayed at."""
    src = _sources(spark, source_dir)
    return recommendations.hotel_recommendations(src.hotel_bookings, src.hotel, src.customers, n)


def daily_bookings_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 28,
                            history_end: dt.date | None = None) -> DataFrame:
    """Daily flight and hotel bookings forecast for the days after the history.

    ``history_end`` leaves out later bookings; by default the history ends with
    the last month that is not thin (see ``forecast.daily_series``).
    """
    volume = forecast.bookings_by_date(read_table(spark, source_dir, "flight_bookings"),
                                       read_table(spark, source_dir, "hotel_bookings"))
    series = materialize(forecast.daily_series(volume, history_end), "booking-series")
    return forecast.fit_and_forecast(series, horizon_days)
