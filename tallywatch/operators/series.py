"""Operators for aggregated time series: trailing windows, subtotals, pivots and gap filling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from tallywatch import policy
from tallywatch.functions.measures import roll_up_measures


def trailing_days_window(key: str, date_col: str, days: int) -> WindowSpec:
    """Return a per-key window over the preceding ``days`` days, excluding the current day."""
    return Window.partitionBy(key).orderBy(unix_date(date_col)).rangeBetween(-days, -1)


def with_subtotal(
    totals: DataFrame, keys: Sequence[str], column: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by ``keys`` and ``column``, adding subtotals with ``column`` as ``ALL``."""
    exploded = totals.withColumn(column, explode(array(column, lit(policy.ALL))))
    return exploded.groupBy(*keys, column).agg(*roll_up_measures(*measures))


def pivot_segments(
    weekly: DataFrame, prefixes: Mapping[str, str], measures: Sequence[str]
) -> DataFrame:
    """Pivot to one row per week, with prefixed measure columns for each segment (0 if absent)."""
    return weekly.groupBy("week_start").agg(
        *(
            F.sum(_zero_unless(col("segment") == segment, name)).alias(prefix + name)
            for segment, prefix in prefixes.items()
            for name in measures
        )
    )


def fill_missing_categories(
    weekly: DataFrame, column: str, categories: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per existing week and category, with zero counts for missing categories."""
    exploded = weekly.withColumn("_value", explode(lit(list(categories))))
    matches_category = col(column) == col("_value")
    filled = exploded.groupBy("week_start", "_value").agg(
        *(
            F.sum(_zero_unless(matches_category, name)).alias(name)
            for name in count_cols
        )
    )
    return filled.withColumnRenamed("_value", column)


def fill_missing_weeks(
    weekly: DataFrame, key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add a row of zero counts for each week missing between a key's first and last week."""
    next_week = lead("week_start").over(Window.partitionBy(key).orderBy("week_start"))
    spans = weekly.withColumn("_until", coalesce(date_sub(next_week, 7), "week_start"))
    weeks = sequence("week_start", "_until", expr("INTERVAL 7 DAYS"))
    is_original_week = col("week_start") == col("_week")
    return spans.withColumn("_week", explode(weeks)).select(
        col("_week").alias("week_start"),
        key,
        *(_zero_unless(is_original_week, name).alias(name) for name in count_cols),
    )


def _zero_unless(condition: Column, column: str) -> Column:
    return when(condition, col(column)).otherwise(0)
