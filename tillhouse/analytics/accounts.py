"""Detect likely duplicate customer accounts with fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normal_name
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.similar_texts import one_edit_links
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import materialize


def cluster_similar_accounts(customers_df: DataFrame) -> DataFrame:
    """Cluster accounts in each region by transitively linking names within edit distance 1.

    Normalized names are deduplicated per region before matching, so each is processed only once.
    """
    accounts_df = customers_df.select(
        "customer_id",
        F.col("region").alias("scope"),
        normal_name("customer_name").alias("text"),
    )
    accounts_df = accounts_df.filter(F.isnotnull("scope") & (F.col("text") != ""))
    distinct_names_df = accounts_df.groupBy("scope", "text").agg(
        F.min("customer_id").alias("id"), F.count("*").alias("accounts")
    )
    distinct_names_df = materialize(distinct_names_df)

    components_df = connected_components(
        one_edit_links(distinct_names_df)
    ).withColumnRenamed("node", "id")
    clusters_df = distinct_names_df.join(components_df, "id", "left")
    clusters_df = clusters_df.filter(F.isnotnull("component") | (F.col("accounts") > 1))
    clusters_df = clusters_df.withColumn("group_id", F.coalesce("component", "id"))
    sizes_df = clusters_df.groupBy("group_id").agg(
        F.sum("accounts").alias("group_size")
    )
    members_df = lookup_join(
        accounts_df, lookup_join(clusters_df, sizes_df, "group_id"), "scope", "text"
    )
    return members_df.select("customer_id", "group_id", "group_size")


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate accounts, which split one person's orders across customer mart rows."""
    return cluster_similar_accounts(Exports(spark, source_dir).read("customers"))
