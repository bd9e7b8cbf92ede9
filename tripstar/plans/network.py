"""The booked route network: airports as nodes, booked legs as edges.

Edges come from distinct seat bookings with both airports known and
different; an edge's weight is its number of booked seats.  The edge set is
bounded by the number of airport pairs actually flown, far below the number
of bookings, and is deduplicated by a partial aggregate before the
iterations start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators import graph
from tripstar.operators.dedup import distinct_flights


def route_edges(bookings: DataFrame) -> DataFrame:
    """Directed, seat-weighted edges ``src, dst, weight``."""
    rows = distinct_flights(bookings, ["airport_src", "airport_dst"]).where(
        F.col("airport_src").isNotNull() & F.col("airport_dst").isNotNull()
        & (F.col("airport_src") != F.col("airport_dst")))
    return rows.groupBy(F.col("airport_src").alias("src"), F.col("airport_dst").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("weight"))


def busiest_origin(bookings: DataFrame):
    """Airport with the most seats departing from it (ties: smallest id)."""
    departures = (distinct_flights(bookings, ["airport_src"])
                  .where(F.col("airport_src").isNotNull())
                  .groupBy("airport_src").agg(F.count(F.lit(1)).alias("seats")))
    top = departures.orderBy(F.desc("seats"), F.asc("airport_src")).first()
    return None if top is None else top["airport_src"]


def airport_hops_from_hub(bookings: DataFrame, origin=None) -> DataFrame:
    """Fewest legs from the hub (busiest origin unless given) to each airport."""
    if origin is None:
        origin = busiest_origin(bookings)
    spark = bookings.sparkSession
    if origin is None:
        return spark.createDataFrame([], "airport_id bigint, hops int")
    hops = graph.shortest_hops(route_edges(bookings), origin)
    return hops.select(F.col("node").cast("long").alias("airport_id"),
                       F.col("hops").cast("int").alias("hops"))


def airport_pagerank(bookings: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over seat-weighted routes."""
    ranks = graph.pagerank(route_edges(bookings), damping)
    return ranks.select(F.col("node").cast("long").alias("airport_id"),
                        F.col("rank").cast("double").alias("rank"))


def route_network_components(airports: DataFrame, bookings: DataFrame) -> DataFrame:
    """Connected parts of the undirected network of known airports."""
    nodes = airports.select(F.col("airport_id").alias("node")).where(F.col("node").isNotNull())
    known = nodes.select(F.col("node").alias("k"))
    edges = (route_edges(bookings)
             .join(known, F.col("src") == F.col("k"), "left_semi")
             .join(known.select(F.col("k").alias("k2")), F.col("dst") == F.col("k2"), "left_semi"))
    components = graph.connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").cast("long").alias("airport_id"),
        F.col("component").cast("long").alias("component_id"),
        F.col("component_size").cast("long").alias("component_size"))


def direct_route_candidates(flights: DataFrame) -> DataFrame:
    """Airport pairs that customers travel only by connecting flights.

    A trip's ends follow from its legs alone: the origin is left once more than it is
    reached, the destination reached once more than it is left, and all other airports
    balance.  Round trips have no such ends.  Trips with a flight that lacks an airport
    are left out.  ``revenue`` is that of all seats of the trips.
    """
    rows = distinct_flights(flights, ["airport_src", "airport_dst", "price"])
    known = F.col("airport_src").isNotNull() & F.col("airport_dst").isNotNull()
    # First one row per leg, then per trip: seats are not carried further.
    legs = rows.groupBy("trip_id", "flight_number", "airport_src", "airport_dst").agg(
        F.sum("price").alias("revenue"))
    trips = legs.groupBy("trip_id").agg(
        F.sum("revenue").alias("revenue"), F.count_if(known).alias("n_legs"),
        (F.count_distinct("flight_number")
         - F.count_distinct(F.when(known, F.col("flight_number")))).alias("n_unknown")) \
        .where("n_legs >= 2 AND n_unknown = 0")
    visit = lambda airport, change: F.struct(F.col(airport).alias("airport"), F.lit(change).alias("d"))
    balance = legs.where(known).select("trip_id", F.inline(
        F.array(visit("airport_src", 1), visit("airport_dst", -1)))) \
        .groupBy("trip_id", "airport").agg(F.sum("d").alias("d")).where("d <> 0")
    ends = balance.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("d").alias("most"), F.min("d").alias("least"),
        F.max_by("airport", "d").alias("origin"), F.min_by("airport", "d").alias("destination")) \
        .where("n = 2 AND most = 1 AND least = -1")
    direct = flights.select(F.col("airport_src").alias("origin"),
                            F.col("airport_dst").alias("destination")).distinct()
    return (trips.join(ends, "trip_id").groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("revenue").cast("long").alias("revenue"))
            .join(direct, ["origin", "destination"], "left_anti"))
