"""Physical plans stay on the JVM and never pair rows blindly."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tripstar import jobs

LAZY_QUERIES = (
    "daily_hotel_avg_price", "daily_booking_volume", "ticket_price_trend",
    "monthly_airline_revenue", "route_monthly_traffic", "top_routes_per_month",
    "airport_daily_movements", "customer_travel_summary", "repeat_customer_rate_monthly",
    "package_trips", "hotel_room_nights_daily", "hotel_city_stay_length",
    "breakfast_uptake_by_country", "trip_itinerary_summary", "travel_class_mix_by_airline",
    "ticket_price_percentiles", "approx_ticket_price_quantiles", "approx_daily_unique_customers",
    "seat_double_bookings", "overlapping_hotel_stays", "daily_revenue_running_total",
    "weekly_booking_volume_yoy", "top_customers_by_bookings", "ticket_price_outliers",
    "raw_null_profile", "booking_key_duplicates", "booking_orphan_references",
    "dedupe_hotel_bookings", "customer_country_variants", "calendar_coverage_gaps",
    "shared_dimension_names", "customer_state_as_of", "customer_country_at_departure",
    "staging_constraint_report", "class_stratified_sample", "daily_booking_revenue",
    "airline_market_share_monthly", "customer_cohort_activity",
)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_and_no_cartesian_join(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_booking_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.ticket_price_trend(spark, small_dir))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any("departure_date" in line and "travel_class" not in line for line in scan)


def test_calendar_is_broadcast(spark, small_dir):
    plan = _plan(jobs.daily_booking_volume(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fact_from_distinct_staging_needs_no_shuffle(spark, small_dir):
    from tripstar.plans.warehouse import StarSchema
    from tripstar.sources.tables import Sources
    star = StarSchema(Sources(spark, small_dir), deduplicated=True)
    shuffles = re.compile(r"^\(\d+\) Exchange$", re.MULTILINE)
    plan = _plan(star.fact_flight_bookings)
    assert not shuffles.findall(plan) and "SortMergeJoin" not in plan
    raw = _plan(StarSchema.from_folder(spark, small_dir).fact_flight_bookings)
    assert len(shuffles.findall(raw)) == 1


def test_daily_facts_from_distinct_staging_move_each_booking_once(spark, small_dir):
    from tripstar.plans.warehouse import StarSchema
    from tripstar.sources.tables import Sources
    star = StarSchema(Sources(spark, small_dir), deduplicated=True)
    for fact in (star.fact_daily_flight_bookings, star.fact_daily_hotel_bookings):
        assert len(re.findall(r"^\(\d+\) Exchange$", _plan(fact), re.MULTILINE)) == 1
