"""What shoppers do before they buy: visits, funnels, abandoned carts and paths between products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import DAY, seconds_between, utc_date
from tillhouse.functions.money import to_cents
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.previous import with_previous
from tillhouse.operators.sessions import (
    SESSION_GAP_SECONDS,
    activity_spans,
    assign_session_numbers,
    session_bucket,
)
from tillhouse.plans.bronze import get_accepted_rows, valid_events
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import CART, PURCHASE, FUNNEL_STEPS, VIEW
from tillhouse.storage.scratch import materialize

_TIME_BUCKET_KEYS = ["customer_id", "slot"]
_SESSION_KEYS = ["customer_id", "session_number"]


def visits(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Aggregate events to one row per session, spreading very long sessions across tasks.

    Events are scanned once and pre-aggregated by customer and time bucket (`slot`). Session
    boundaries and metrics are both derived from these aggregates. Distinct products are recounted
    only for sessions that span multiple buckets.
    """
    # Rebalance by bucket first so events are aggregated before the wider aggregate rows are shuffled.
    rebalanced = (
        events.select("*", session_bucket(gap_seconds))
        .hint("rebalance", *_TIME_BUCKET_KEYS)
        .drop("slot")
    )
    product_event = F.when(
        F.isnotnull("product_id"), F.struct("event_time", "event_id", "product_id")
    )
    spans = activity_spans(
        rebalanced,
        gap_seconds,
        F.count("*").alias("event_count"),
        *(
            F.count_if(F.col("event_type") == event_type).alias(name)
            for name, event_type in FUNNEL_STEPS.items()
        ),
        F.collect_set("product_id").alias("product_ids"),
        F.min(product_event)["product_id"].alias("entry_product_id"),
    )
    spans = materialize(spans.withColumn("products", F.size("product_ids")))

    sessionized = assign_session_numbers(spans.drop("product_ids"), gap_seconds)
    bucket_with_product = F.when(F.isnotnull("entry_product_id"), F.col("slot"))
    sessions = sessionized.groupBy(_SESSION_KEYS).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(
            F.sum(name).alias(name)
            for name in ("event_count", *FUNNEL_STEPS, "products")
        ),
        F.min_by("entry_product_id", bucket_with_product).alias("entry_product_id"),
    )
    bucket_count = F.count("*").over(Window.partitionBy(_SESSION_KEYS)).alias("slots")
    multi_bucket_sessions = sessionized.select(
        *_SESSION_KEYS, "slot", bucket_count
    ).filter(F.col("slots") > 1)
    session_products = lookup_join(
        spans, multi_bucket_sessions, *_TIME_BUCKET_KEYS
    ).select(*_SESSION_KEYS, F.explode("product_ids").alias("id"))
    product_counts = session_products.groupBy(_SESSION_KEYS).agg(
        F.count_distinct("id").alias("recounted")
    )
    sessions = sessions.join(product_counts, _SESSION_KEYS, "left")
    return sessions.withColumn("products", F.coalesce("recounted", "products")).drop(
        "recounted"
    )


def event_sessions(
    spark: SparkSession, source_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each customer's events and return per-session metrics."""
    return visits(valid_events(Exports(spark, source_dir).read("events")), gap_seconds)


def build_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count journeys reaching the view, cart and purchase steps, by day and category.

    A journey starts at a customer's first view of a product on a given day and lasts 24 hours. An
    event can therefore only match journeys from the same or the previous day, and is joined on
    just those two dates. Steps are deduplicated per second, which bounds the rows per journey.
    """
    journey_keys = ["customer_id", "product_id", "view_date"]
    event_type = F.col("event_type")
    event_time = F.col("event_time")
    events = events.filter(F.isnotnull("product_id")).withColumn(
        "view_date", utc_date(event_time)
    )
    first_views = (
        events.filter(event_type == VIEW)
        .groupBy(journey_keys)
        .agg(F.min(event_time).alias("start"))
    )

    steps = (
        events.filter(event_type.isin(CART, PURCHASE))
        .select(*journey_keys, event_type, event_time)
        .distinct()
    )
    candidate_dates = F.explode(F.array("view_date", F.date_sub("view_date", 1)))
    steps = first_views.join(
        steps.withColumn("view_date", candidate_dates), journey_keys, "left"
    )
    time_in_window = F.when(
        seconds_between("start", event_time).between(0, DAY), event_time
    )
    outcomes = steps.groupBy(journey_keys).agg(
        F.min(F.when(event_type == CART, time_in_window)).alias("first_cart"),
        F.max(F.when(event_type == PURCHASE, time_in_window)).alias("last_purchase"),
    )
    enriched = lookup_join(
        outcomes, products.select("product_id", "category"), "product_id", how="left"
    )
    step_counts = enriched.groupBy("view_date", "category").agg(
        F.count("*").alias("viewed"),
        F.count("first_cart").alias("carted"),
        F.count_if(F.col("last_purchase") >= F.col("first_cart")).alias("purchased"),
    )
    return step_counts.withColumn(
        "conversion_rate", F.col("purchased") / F.col("viewed")
    )


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report conversion from product views to cart additions and purchases."""
    exports = Exports(spark, source_dir)
    return build_funnel(
        get_accepted_rows("events", exports.read("events")), exports.read("products")
    )


def find_abandoned_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Find cart additions after which 24 hours elapsed without a purchase of the product.

    Each addition is joined to one summary row per customer, product and day, holding that day's
    last purchase and the first purchase on any later day. Events may contain duplicates and are
    scanned once.
    """
    item_keys = ["customer_id", "product_id"]
    event_type = F.col("event_type")
    event_time = F.col("event_time")
    observation = Observation()
    events = events.observe(
        observation, F.max(F.unix_seconds(event_time)).alias("latest")
    )
    steps = events.filter(event_type.isin(CART, PURCHASE) & F.isnotnull("product_id"))
    steps = materialize(steps).withColumn("day", utc_date(event_time))
    purchase_time = F.when(event_type == PURCHASE, event_time)
    later_days_window = Window.partitionBy(item_keys).orderBy(F.desc("day"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_purchases = steps.groupBy(*item_keys, "day").agg(
        F.min(purchase_time).alias("first_purchase"),
        F.max(purchase_time).alias("last_purchase"),
    )
    daily_purchases = daily_purchases.withColumn(
        "next_purchase_time", F.min("first_purchase").over(later_days_window)
    )

    purchased_same_day = F.col("last_purchase") >= event_time
    purchased_next_day = seconds_between(event_time, "next_purchase_time") <= DAY
    window_elapsed = (
        F.lit(observation.get["latest"]) - F.unix_seconds(event_time) >= DAY
    )
    carts = lookup_join(
        steps.filter((event_type == CART) & window_elapsed).distinct(),
        daily_purchases,
        *item_keys,
        "day",
    )
    abandoned = carts.filter(
        ~(purchased_same_day | purchased_next_day).eqNullSafe(True)
    )
    prices = products.select("product_id", to_cents("base_price").alias("base_price"))
    return lookup_join(abandoned, prices, "product_id", how="left").select(
        "event_id",
        *item_keys,
        event_time.alias("cart_time"),
        "base_price",
        "next_purchase_time",
    )


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report abandoned cart additions with the product's price and any later purchase time."""
    exports = Exports(spark, source_dir)
    return find_abandoned_carts(
        get_accepted_rows("events", exports.read("events")), exports.read("products")
    )


def count_view_transitions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count transitions from a `source` to a `target` product between consecutive views."""
    views = with_previous(
        materialize(
            events.filter((F.col("event_type") == VIEW) & F.isnotnull("product_id"))
        ),
        keys=["customer_id"],
        time="event_time",
        ties=["event_id", "product_id"],
        within_seconds=gap_seconds,
    )
    transitions = views.selectExpr(
        "previous.product_id AS source", "product_id AS target"
    )
    by_edge = transitions.filter(F.col("source") != F.col("target")).groupBy(
        "source", "target"
    )
    return by_edge.agg(F.count("*").alias("weight"))


def product_browse_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by PageRank over the view transition graph."""
    edges = count_view_transitions(
        valid_events(Exports(spark, source_dir).read("events"))
    )
    return pagerank(edges).withColumnRenamed("node", "product_id")
