"""Item-to-item recommendations of products a customer has not yet purchased.

Each seed product (`shelf`) has a list of related products, ranked by co-occurrence and smoothed
towards overall popularity. Purchases are weighted by order count and product rarity. A candidate's
score is its highest weighted share across the customer's seeds, i.e. their purchased products.

Each customer who bought two products adds one co-occurrence (vote) to both lists. A seed's top
buyer (`keeper`) is its customer with the most distinct products. Products co-purchased only by the
top buyer have one vote each and therefore rank by popularity. They are read directly from that
buyer's basket, which avoids generating all pairs for a large shared account.

For a customer with b purchases, the top n new products are within the first n + b ranks of their
seeds' lists, those seeds' top buyers' baskets and the best sellers. Results are therefore exact
without a customer-product cross join. If one of those top buyers bought n + b products, n new ones
score above a single vote for that seed. Candidates below this bound (`floor`) are pruned early.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.models.store import ModelStore
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import with_place
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import RECOMMENDATIONS
from tillhouse.storage.scratch import materialize

MODEL = "product_recommendations"

# Smooth each seed's list with a prior of this many purchases, distributed by overall popularity.
PRIOR_PURCHASES = 100
# Seeds with more votes than this are salted for counting and ranking. Does not affect results.
CROWDED_SHELF = 1_000_000

_PURCHASE_KEY = ["customer_id", "product_id"]
_RANKS_PER_ROW = 4096
_PLACES_PER_KEY = 32
_VOTES_PER_TASK = 500_000


def build_recommendations(
    lake: Lake, sales: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """Store recommendations trained on pre-cutoff sales and record hits on the holdout period."""
    by_period = sales.groupBy(
        *_PURCHASE_KEY, (F.col("order_date") < cutoff).alias("is_past")
    )
    purchases = materialize(by_period.agg(F.count_distinct("order_id").alias("orders")))
    owned = purchases.filter("is_past")
    basket_sizes = owned.groupBy("customer_id").agg(F.count("*").alias("bought"))
    search_depths = basket_sizes.withColumn("depth", F.col("bought") + count)

    best_sellers = _rank_best_sellers(owned)
    popular = lookup_join(_explode_ranks(search_depths), best_sellers, "place")
    popular = materialize(popular.select(*_PURCHASE_KEY, F.col("share").alias("score")))
    candidates = _score_candidates(owned, search_depths, best_sellers, popular)
    recommendations = lake.store(RECOMMENDATIONS, _best_new(candidates, owned, count))

    new_purchases = purchases.filter(~F.col("is_past")).join(
        owned, _PURCHASE_KEY, "left_anti"
    )
    lists_by_metric = {
        "model_hits": recommendations,
        "baseline_hits": _best_new(popular, owned, count),
    }
    hits = run_concurrently(
        lake.spark,
        (
            partial(_count_hits, rows, new_purchases)
            for rows in lists_by_metric.values()
        ),
    )
    ModelStore(lake, MODEL).record_quality(dict(zip(lists_by_metric, hits)))
    return recommendations


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Recommend ten new products to each customer with a purchase before the cutoff."""
    return build_recommendations(
        Lake.scratch(spark),
        build_sales_from_exports(Exports(spark, source_dir)),
        cutoff,
    )


def _rank_best_sellers(owned: DataFrame) -> DataFrame:
    """Return each product's rank by buyers (`place`), purchase `share` and IDF (`rarity`)."""
    purchase_count, customer_count = owned.agg(
        F.count("*"), F.count_distinct("customer_id")
    ).first()
    buyer_count = F.count("*")
    products = owned.groupBy("product_id").agg(
        (buyer_count / purchase_count).alias("share"),
        F.log1p(customer_count / buyer_count).alias("rarity"),
    )
    return materialize(with_place(products, [F.desc("share"), "product_id"]))


def _score_candidates(
    owned: DataFrame,
    search_depths: DataFrame,
    best_sellers: DataFrame,
    popular: DataFrame,
) -> DataFrame:
    """Return scored candidates guaranteed to include each customer's top unpurchased products."""
    weight = (F.col("orders") * F.col("rarity")).alias("weight")
    weighted = lookup_join(owned, best_sellers, "product_id").select(
        *_PURCHASE_KEY, "share", weight
    )
    baskets = materialize(
        with_place(weighted, [F.desc("share"), "product_id"], ["customer_id"])
    )
    seeds = baskets.selectExpr("customer_id", "product_id AS shelf", "weight")
    seed_buyers = materialize(lookup_join(seeds, search_depths, "customer_id"))
    top_buyer = F.max_by("customer_id", F.struct("bought", "customer_id")).alias(
        "keeper"
    )
    seed_stats = seed_buyers.groupBy("shelf").agg(
        F.expr("sum(bought - 1) AS size"),
        F.max("bought").alias("keeper_bought"),
        top_buyer,
    )
    seed_stats = seed_stats.withColumn(
        "paired_votes", F.expr("size - (keeper_bought - 1)")
    )
    seed_buyers = materialize(lookup_join(seed_buyers, seed_stats, "shelf"))
    (vote_count,) = (
        seed_buyers.filter("customer_id != keeper")
        .agg(F.expr("sum(bought - 1)"))
        .first()
    )
    related_products = _rank_related_products(
        _cooccurrence_votes(seed_buyers, baskets), vote_count or 0
    )

    score_per_vote = F.col("weight") / (F.col("size") + PRIOR_PURCHASES)
    has_enough_candidates = F.col("keeper_bought") >= F.col("depth")
    by_top_buyer = seed_buyers.groupBy("customer_id", "depth", "keeper").agg(
        F.max(score_per_vote).alias("per_vote"),
        F.max(F.when(has_enough_candidates, score_per_vote).otherwise(0)).alias(
            "floor"
        ),
    )
    by_top_buyer = materialize(by_top_buyer)
    by_customer = by_top_buyer.groupBy("customer_id").agg(
        F.max("per_vote").alias("per_vote"), F.max("floor").alias("floor")
    )
    min_scores = by_customer.drop("per_vote")

    paired_seeds = seed_buyers.filter("paired_votes > 0").withColumn(
        "depth", F.least("depth", "paired_votes")
    )
    related_candidates = _join_top_ranked(
        lookup_join(paired_seeds, min_scores, "customer_id"), related_products, "shelf"
    )

    # Every product in the top buyer's basket has at least one vote.
    basket_candidates = by_top_buyer.filter("keeper != customer_id").drop("floor")
    basket_candidates = _explode_ranks(
        lookup_join(basket_candidates, min_scores, "customer_id")
    )
    basket_candidates = lookup_join(
        basket_candidates,
        baskets.withColumnRenamed("customer_id", "keeper"),
        "keeper",
        "place",
    )

    # Products that never co-occur with a seed are scored from the popularity prior alone.
    popular_candidates = lookup_join(popular, by_customer, "customer_id")
    candidate_cols = [*_PURCHASE_KEY, "floor"]
    candidates = (
        related_candidates.selectExpr(*candidate_cols, "weight * share AS score")
        .union(
            basket_candidates.selectExpr(
                *candidate_cols, f"per_vote * (1 + {PRIOR_PURCHASES} * share)"
            )
        )
        .union(
            popular_candidates.selectExpr(
                *candidate_cols, f"per_vote * {PRIOR_PURCHASES} * score"
            )
        )
    )
    return candidates.filter("score >= floor").drop("floor")


def _cooccurrence_votes(seed_buyers: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return one row per co-occurrence with a seed, from buyers other than its top buyer.

    The top buyer's vote is recorded on those rows as the 0/1 flag `keepers`.
    """
    num_salts = F.ceil(F.col("paired_votes") / CROWDED_SHELF)
    seed_cols = ["shelf", "size", "parts"]
    other_buyers = seed_buyers.filter(
        "customer_id != keeper AND bought > 1"
    ).withColumn("parts", num_salts)
    other_buyers = other_buyers.selectExpr(
        "customer_id", "keeper", "bought AS depth", *seed_cols
    )
    basket_items = _join_top_ranked(
        other_buyers.drop(*seed_cols).distinct(), baskets, "customer_id"
    )
    top_buyer_items = baskets.selectExpr(
        "customer_id AS keeper", "product_id", "1 AS vote"
    )
    basket_items = lookup_join(
        basket_items, top_buyer_items, "keeper", "product_id", how="left"
    )
    pairs = _join_top_ranked(
        other_buyers, basket_items, "customer_id", "keeper"
    ).filter("product_id != shelf")
    return pairs.selectExpr(
        *seed_cols, "product_id", "share", "zeroifnull(vote) AS keepers"
    )


def _rank_related_products(votes: DataFrame, vote_count: int) -> DataFrame:
    """Compute each product's `share` and `place` per seed. Counting and ranking share a shuffle."""
    salt = F.pmod(F.xxhash64("product_id"), F.col("parts"))
    num_partitions = max(
        votes.sparkSession.sparkContext.defaultParallelism,
        vote_count // _VOTES_PER_TASK,
    )
    salted = votes.withColumn("part", salt).repartition(num_partitions, "shelf", "part")
    smoothed_count = (
        F.col("count") + F.col("keepers") + PRIOR_PURCHASES * F.col("share")
    )
    pair_counts = salted.groupBy(salted.columns).count()
    pair_counts = pair_counts.withColumn(
        "share", smoothed_count / (F.col("size") + PRIOR_PURCHASES)
    )

    output_cols = ["shelf", "product_id", "share"]
    order_by = [F.desc("share"), "product_id"]
    rank = (
        F.row_number()
        .over(Window.partitionBy("shelf", "part").orderBy(*order_by))
        .alias("place")
    )
    is_skewed = (F.col("parts") > 1).alias("is_crowded")
    ranked = materialize(pair_counts.select(*output_cols, rank, is_skewed))
    unskewed = ranked.filter("NOT is_crowded").drop("is_crowded")
    skewed = ranked.filter("is_crowded").select(output_cols)
    if skewed.isEmpty():
        return unskewed
    return unskewed.unionByName(with_place(skewed, order_by, keys=["shelf"]))


def _join_top_ranked(rows: DataFrame, rankings: DataFrame, *keys: str) -> DataFrame:
    """Join each row to its top `depth` ranked entries, adding a rank bucket to the join key."""
    rank_bucket = F.expr(f"explode(sequence(0L, (depth - 1) div {_PLACES_PER_KEY}))")
    bucketed = rankings.withColumn(
        "stretch", F.expr(f"(place - 1) div {_PLACES_PER_KEY}")
    )
    joined = lookup_join(
        rows.withColumn("stretch", rank_bucket), bucketed, *keys, "stretch"
    )
    return joined.filter("place <= depth").drop("stretch", "depth")


def _explode_ranks(rows: DataFrame) -> DataFrame:
    """Emit one row per `place` from 1 to `depth`, splitting long ranges across tasks first."""
    start = F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
    chunks = rows.withColumn("start", start).repartition("customer_id", "start")
    end = F.least(F.col("start") + _RANKS_PER_ROW - 1, "depth")
    return chunks.withColumn("place", F.explode(F.sequence("start", end))).drop(
        "start", "depth"
    )


def _best_new(offers: DataFrame, owned: DataFrame, count: int) -> DataFrame:
    max_scores = offers.groupBy(_PURCHASE_KEY).agg(F.max("score").alias("score"))
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    unpurchased = max_scores.join(owned, _PURCHASE_KEY, "left_anti")
    ranked = unpurchased.withColumn("position", F.row_number().over(rank_window))
    return ranked.filter(F.col("position") <= count)


def _count_hits(offered: DataFrame, discovered: DataFrame) -> int:
    """Count customers who later purchased at least one of their recommended products."""
    return (
        discovered.join(offered, _PURCHASE_KEY, "left_semi")
        .select("customer_id")
        .distinct()
        .count()
    )
