"""Bronze to silver: cast paid order rows and join them to the customer and product dimensions.

The rest of the library refers to the rows of this table as sales.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown, create_literal_df
from tillhouse.functions.dates import real_date, real_date_sql
from tillhouse.functions.money import to_cents
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import bronze
from tillhouse.quality.checks import QualityError, run_quality_gate, read_gate_report
from tillhouse.quality.rules import (
    ViolationConditions,
    ForeignKey,
    NotEmpty,
    any_violation,
    filter_valid,
    filter_invalid,
    rejection_struct,
    no_nulls,
    is_nonpositive,
    positive,
    row_violations,
)
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import ORDERS, PAID
from tillhouse.storage.lake import Lake, WriteMetrics
from tillhouse.storage.layout import ORDER_QUARANTINE, SALES
from tillhouse.storage.updates import SET_ASIDE_DIR, StagedUpdate, staged_update

INPUTS = ("orders", "customers", "products")
DATASET = "silver_orders"

RULES = [
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("orders", "product_id", "products", "product_id"),
    NotEmpty(DATASET),
    *no_nulls(DATASET, "order_id", "customer_id", "product_id", "order_date"),
    *positive(DATASET, "quantity", "total_amount"),
]

_HALF_A_CENT = 0.005


def cast_customers(customers: DataFrame) -> DataFrame:
    """Drop customers with a null name and parse `registration_date` (null if unparseable)."""
    named_customers = customers.filter("customer_name IS NOT NULL")
    return named_customers.withColumn(
        "registration_date", real_date("registration_date")
    )


def cast_products(products: DataFrame) -> DataFrame:
    """Drop products with a null name and cast `base_price` to an exact decimal amount."""
    named_products = products.filter("product_name IS NOT NULL")
    return named_products.withColumn("base_price", to_cents("base_price"))


def enrich(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join paid orders to customers and products with non-null names; apply no other rule."""
    return _join_dimensions(_get_paid_orders(orders), customers, products)


def build_sales(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return enriched orders that pass all bronze and silver rules, from raw or bronze inputs."""
    return match_sales(get_valid_paid_orders(orders), customers, products)


def get_valid_paid_orders(orders: DataFrame) -> DataFrame:
    """Return typed paid orders that pass the row-level rules. Foreign keys are not checked."""
    paid_orders = _get_paid_orders(bronze.get_accepted_rows("orders", orders))
    return downcast_quantity(filter_valid(paid_orders, row_violations(RULES, DATASET)))


def match_sales(
    valid_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join valid paid orders to their accepted customer and product."""
    return _join_dimensions(
        valid_orders,
        bronze.get_accepted_rows("customers", customers),
        bronze.get_accepted_rows("products", products),
    )


def downcast_quantity(df: DataFrame) -> DataFrame:
    """Cast `quantity` to int for storage. Validate first, since values that overflow become null."""
    return df.withColumn("quantity", F.col("quantity").try_cast("int"))


def build_sales_from_exports(exports: Exports) -> DataFrame:
    """Build the sales directly from raw exports, without persisting any layer."""
    return build_sales(**exports.read_all(*INPUTS))


def order_violations() -> ViolationConditions:
    """Return the row-level violation conditions for raw orders, in reporting order."""
    required_columns = ("order_id", "customer_id", "product_id", "order_date", "status")
    return {
        **{f"null_{column}": f"{column} IS NULL" for column in required_columns},
        "bad_date": f"(order_date IS NOT NULL AND {real_date_sql('order_date')} IS NULL)",
        "nonpositive_quantity": is_nonpositive("quantity"),
        "nonpositive_amount": f"(total_amount IS NOT NULL AND total_amount < {_HALF_A_CENT})",
    }


def reference_violations() -> ViolationConditions:
    """Return the foreign key violation conditions for order rows from `with_match_flags`."""
    return {
        "unknown_customer": "(customer_id IS NOT NULL AND customer_known IS NULL)",
        "unknown_product": "(product_id IS NOT NULL AND product_known IS NULL)",
    }


def with_match_flags(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Flag whether each order row, of any status, matches an accepted customer and product."""
    match_flag = F.lit(True)
    customer_dim = bronze.get_accepted_rows("customers", customers)
    product_dim = bronze.get_accepted_rows("products", products)
    customer_dim = customer_dim.select(
        "customer_id", match_flag.alias("customer_known")
    )
    product_dim = product_dim.select("product_id", match_flag.alias("product_known"))
    flagged_df = lookup_join(orders, customer_dim, "customer_id", how="left")
    return lookup_join(flagged_df, product_dim, "product_id", how="left")


def get_invalid_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return order rows of any status that fail a bronze or silver rule, with their reasons.

    A paid row appears either in this result or in the sales, never both.
    """
    flagged_df = with_match_flags(orders, customers, products)
    return filter_invalid(
        flagged_df, {**order_violations(), **reference_violations()}
    ).select(*ORDER_QUARANTINE.columns)


def classify_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the sales plus the invalid rows flagged for quarantine, in one pass over the orders."""
    customer_dim = cast_customers(bronze.get_accepted_rows("customers", customers))
    product_dim = cast_products(bronze.get_accepted_rows("products", products))
    df = orders.select(*ORDERS)
    df = lookup_join(
        df,
        customer_dim.withColumn("customer_known", F.lit(True)),
        "customer_id",
        how="left",
    )
    df = lookup_join(
        df,
        product_dim.withColumn("product_known", F.lit(True)),
        "product_id",
        how="left",
    )
    violations = {**order_violations(), **reference_violations()}
    derived_columns = {
        SET_ASIDE_DIR: rejection_struct(F.struct(*ORDERS), violations),
        "order_date": real_date("order_date"),
        "total_amount": to_cents("total_amount"),
    }
    return downcast_quantity(
        df.filter(f"status = '{PAID}' OR {any_violation(violations)}").withColumns(
            derived_columns
        )
    )


def load(
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keep_other_days: bool = False,
) -> WriteMetrics:
    """Write the sales and quarantine the invalid rows; fail if no sales remain.

    By default, `orders` is the full history and date partitions missing from it are cleared.
    With `keep_other_days`, it is an incremental batch and only its partitions are overwritten.
    """
    with staged_update(lake) as update:
        classified_df = classify_orders(
            lake.without_erased(orders), customers, products
        )
        metrics, rejected_df = update.sort_out(SALES, classified_df)
        if not metrics.rows:
            raise QualityError(NotEmpty(DATASET).message)
        dates = metrics.partitions if keep_other_days else None
        update.publish_as_replacement(SALES, dates)
        requarantine_days(update, rejected_df, dates)
    return metrics


def load_strictly(
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    keep_other_days: bool = False,
) -> WriteMetrics:
    """Like `load`, but a single orphan or invalid row fails the job before any data is written."""
    with staged_update(lake) as update:
        orders = lake.without_erased(orders)
        enriched_df = enrich(orders, customers, products)
        inputs = {"orders": orders, "customers": customers, "products": products}
        run_quality_gate(lake, "silver", {**inputs, DATASET: enriched_df}, RULES)
        metrics = update.write(SALES, downcast_quantity(enriched_df))
        dates = metrics.partitions if keep_other_days else None
        update.publish_as_replacement(SALES, dates)
        if lake.exists(ORDER_QUARANTINE):
            # Rows quarantined by an earlier load must not be replayed into the new partitions.
            requarantine_days(
                update,
                create_literal_df(lake.spark, [], ORDER_QUARANTINE.columns),
                dates,
            )
    return metrics


def requarantine_days(
    update: StagedUpdate, rejected_df: DataFrame, dates: Collection[str] | None
) -> None:
    """Stage a batch's rejected rows, replacing quarantined rows for `dates` and earlier duplicates.

    If `dates` is None, overwrite the entire quarantine table.
    """
    if dates is None:
        update.replace(ORDER_QUARANTINE, rejected_df)
        return
    new_df = update.keep(rejected_df)
    dates_df = create_literal_df(
        update.lake.spark, [(date,) for date in dates], {"order_date": "string"}
    )
    affected_weeks = ORDER_QUARANTINE.partitions_of(
        new_df.select("order_date").union(dates_df)
    )
    is_replaced = F.isnotnull("order_date") & F.col("order_date").isin(list(dates))
    existing_df = update.lake.read(ORDER_QUARANTINE, affected_weeks).filter(
        ~is_replaced
    )
    join_key = F.struct(*ORDERS).alias(
        "whole"
    )  # Joining on a struct makes the comparison null-safe.
    existing_df = lookup_join(
        existing_df.select("*", join_key),
        new_df.select(join_key).distinct(),
        "whole",
        how="anti",
    )
    update.replace(
        ORDER_QUARANTINE, existing_df.drop("whole").unionByName(new_df), affected_weeks
    )


def create_lake_with_sales(exports: Exports) -> Lake:
    """Create a scratch lake containing only the silver table, for downstream jobs."""
    lake = Lake.scratch(exports.spark)
    lake.overwrite(SALES, build_sales_from_exports(exports))
    return lake


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze, build silver from it and return the resulting silver table."""
    lake = Lake.scratch(spark)
    bronze.load(lake, Exports(spark, source_dir).read_all(*INPUTS))
    load(lake, **bronze.read_datasets(lake, *INPUTS))
    return lake.read(SALES)


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the valid customers that sales can reference, cast to silver types."""
    customers = Exports(spark, source_dir).read("customers")
    return cast_customers(bronze.get_accepted_rows("customers", customers))


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the valid products that sales can reference, cast to silver types."""
    products = Exports(spark, source_dir).read("products")
    return cast_products(bronze.get_accepted_rows("products", products))


def silver_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the strict load on unfiltered exports and return its gate report, pass or fail."""
    lake = Lake.scratch(spark)
    with suppress(QualityError):
        load_strictly(lake, **Exports(spark, source_dir).read_all(*INPUTS))
    return read_gate_report(lake, "silver")


def order_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine every invalid raw order row with all its reasons, for data owners to review."""
    inputs = Exports(spark, source_dir).read_all(*INPUTS)
    return Lake.scratch(spark).store(ORDER_QUARANTINE, get_invalid_orders(**inputs))


def _get_paid_orders(orders: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        orders.filter(F.col("status") == PAID).select(*ORDERS),
        order_date=real_date("order_date"),
        total_amount=to_cents("total_amount"),
    )


def _join_dimensions(
    paid_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    joined_df = lookup_join(paid_orders, cast_customers(customers), "customer_id")
    return lookup_join(joined_df, cast_products(products), "product_id").select(
        *SALES.columns
    )
