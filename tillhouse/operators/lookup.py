"""Many-to-one joins for skewed fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table on `keys`; `how` is inner, left, semi or anti.

    No broadcast hint is applied: Spark broadcasts the lookup table if its measured size allows and
    otherwise shuffles both sides. Adaptive query execution can then split a skewed key across
    tasks, but only if no other operator shares the join's partitioning. The join keys are therefore
    rebuilt as new columns before the join, in case the lookup was grouped by them, and after it.
    """
    key_aliases = {key: f"matched_{key}" for key in keys}
    # greatest(key, key) copies the key without the optimizer treating it as an alias.
    key_copies = {alias: F.greatest(key, key) for key, alias in key_aliases.items()}
    join_condition = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    joined = facts.join(lookup.withColumns(key_copies).drop(*keys), join_condition, how)
    if how in ("semi", "anti"):
        return joined
    output_keys = {key: F.coalesce(key, alias) for key, alias in key_aliases.items()}
    return joined.withColumns(output_keys).drop(*key_aliases.values())


def filter_to_key_range(df: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Filter `df` to the inclusive min/max range of `column` in `reference`.

    Use before joining on an ID that increases over time. The bounds are pushed down to the Parquet
    scan as literals, so it can skip files with older IDs using their statistics.
    """
    min_key, max_key = reference.agg(F.min(column), F.max(column)).first()
    return df.filter(F.col(column).between(F.lit(min_key), F.lit(max_key)))
