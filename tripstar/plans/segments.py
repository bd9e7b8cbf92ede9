"""Customer segments from travel behaviour, for marketing.

Each customer with bookings is described by how often they fly, how much
they spend per seat, how much of their flying is in premium classes, and how
much they use hotels.  Skewed counts and amounts are log-scaled, all features
standardised, and customers clustered with MLlib's k-means (k-means|| start,
distributed Lloyd iterations).  The model is seeded, so a rerun on the same
data gives the same segments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.text import normalize_text
from tripstar.operators.dedup import distinct_flights, distinct_stays
from tripstar.sources.store import materialize

FEATURES = ("log_seats", "log_trips", "log_avg_ticket", "premium_share", "log_stays",
            "log_nights", "log_hotel_spend")
PREMIUM_CLASSES = ("business", "first", "premium economy")


def customer_features(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Behaviour features per customer id with at least one booking."""
    f = distinct_flights(flights, ["customer_id", "travel_class", "price"]) \
        .where(F.col("customer_id").isNotNull())
    premium = normalize_text("travel_class").isin(*PREMIUM_CLASSES)
    flown = f.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("flight_seats"),
        F.count_distinct("trip_id").alias("flight_trips"),
        F.avg("price").alias("avg_ticket"),
        F.avg(premium.cast("double")).alias("premium_share"))
    s = distinct_stays(stays, ["customer_id", "check_in_date", "check_out_date", "price"]) \
        .where(F.col("customer_id").isNotNull())
    nights = F.greatest(F.datediff("check_out_date", "check_in_date"), F.lit(0))
    stayed = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("hotel_stays"),
        F.sum(nights).alias("hotel_nights"),
        F.sum(F.col("price").cast("long") * nights).alias("hotel_spend"))
    both = flown.join(stayed, "customer_id", "full")

    def log(column: str):
        return F.log1p(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return both.select(
        "customer_id",
        F.coalesce("flight_seats", F.lit(0)).cast("long").alias("flight_seats"),
        F.coalesce("hotel_stays", F.lit(0)).cast("long").alias("hotel_stays"),
        F.coalesce("hotel_spend", F.lit(0)).cast("long").alias("hotel_spend"),
        log("flight_seats").alias("log_seats"), log("flight_trips").alias("log_trips"),
        log("avg_ticket").alias("log_avg_ticket"),
        F.coalesce("premium_share", F.lit(0.0)).alias("premium_share"),
        log("hotel_stays").alias("log_stays"), log("hotel_nights").alias("log_nights"),
        log("hotel_spend").alias("log_hotel_spend"))


def customer_segments(flights: DataFrame, stays: DataFrame, customers: DataFrame,
                      k: int = 5, seed: int = 7) -> DataFrame:
    """Segment per customer: ``customer_id, customer_country, segment`` and the
    behaviour measures the segment was built from."""
    features = materialize(customer_features(flights, stays), "customer-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=40),
    ])
    model = pipeline.fit(features)
    scored = model.transform(features)
    countries = customers.select("customer_id", "customer_country")
    return scored.join(countries, "customer_id", "left").select(
        "customer_id", "customer_country", F.col("segment").cast("int").alias("segment"),
        "flight_seats", F.round(F.expm1("log_avg_ticket"), 2).alias("avg_ticket_price"),
        "premium_share", "hotel_stays", "hotel_spend")
