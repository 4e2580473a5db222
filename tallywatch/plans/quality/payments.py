"""Source table profiling and audits of late-arriving and duplicate payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    unix_micros,
    when,
)

from tallywatch.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    week_start,
)
from tallywatch.functions.measures import roll_up_measures, aggregate_measures
from tallywatch.functions.numbers import floor_div
from tallywatch.operators.joins import salted_lookup_join, union_all
from tallywatch.operators.population import drop_nulls
from tallywatch.sources import Source, Warehouse, materialize
from tallywatch.sources.schemas import SCHEMAS, SCREENING_COLUMNS

REPORT_SOURCES = (
    "screened_txns",
    "excluded_accounts",
    "client_segments",
    "rule_versions",
    "rule_evaluations",
)


def source_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the five report sources: null, blank and distinct counts, plus duplicate rows.

    Raises :class:`~tallywatch.sources.SchemaError` with the table and column name if a source does
    not match its declared schema.
    """
    tables = Warehouse(spark, source)
    return union_all(
        *(_profile_columns(tables.table(name), name) for name in REPORT_SOURCES)
    )


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Derive per-column statistics from value frequencies computed in a single shuffle."""
    schema = SCHEMAS[table_name]
    string_values = array(*(_as_text(*field) for field in schema.items()))
    column_stats = (
        df.select(posexplode(string_values).alias("position", "value"))
        .groupBy("position", "value")
        .agg(count("*").alias("copies"))
        .groupBy("position")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(copies) FILTER (WHERE value IS NULL)").alias("null_count"),
            expr("sum(copies) FILTER (WHERE trim(value) = '')").alias("blank_count"),
            count("value").alias("distinct_count"),
        )
    )
    # A global aggregation returns one row even for an empty table, so every column is reported.
    declared_columns = (
        df.distinct()
        .agg(count("*").alias("distinct_rows"))
        .select("*", posexplode(lit(list(schema))).alias("position", "column_name"))
    )
    return (
        declared_columns.join(column_stats, "position", "left")
        .fillna(0)
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            *column_stats.drop("position").columns,
            (col("row_count") - col("distinct_rows")).alias("surplus_rows"),
        )
    )


def _as_text(col_name: str, data_type: str) -> Column:
    """Cast a column to string without merging distinct values.

    Timestamps use epoch microseconds because local times repeat when daylight saving time ends.
    """
    return (unix_micros(col_name) if data_type == "timestamp" else col(col_name)).cast(
        "string"
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile payment ingestion lag per week, showing how long weekly metrics keep changing.

    Includes all rows with both timestamps, regardless of eligibility. ``over_*`` count lags above
    an hour, a day and a week; ``after_close`` counts rows loaded after their week ended.
    """
    payments = drop_nulls(Warehouse(spark, source).payments(), "txn_ts", "loaded_at")
    lag_seconds = floor_div(
        unix_micros("loaded_at") - unix_micros("txn_ts"), MICROS_PER_SECOND
    )
    arrivals = payments.select(
        week_start("txn_ts"), lag_seconds.alias("lag"), "loaded_at", "is_alert"
    )
    after_close = week_start("loaded_at") > col("week_start")
    return arrivals.groupBy("week_start").agg(
        *aggregate_measures("txns"),
        count_if(col("lag") > SECONDS_PER_HOUR).alias("over_hour"),
        count_if(col("lag") > SECONDS_PER_DAY).alias("over_day"),
        count_if(col("lag") > 7 * SECONDS_PER_DAY).alias("over_week"),
        count_if(after_close).alias("after_close"),
        count_if(after_close & col("is_alert")).alias("alerts_after_close"),
        F.max("lag").alias("max_lag_seconds"),
    )


def duplicate_txn_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate payment ids, which inflate counts and multiply rule hits.

    ``kind`` is ``conflict`` if the payment fields differ, ``reload`` if only the load timestamps
    differ, and ``copy`` for exact duplicates. Full rows are compared only for duplicate ids.
    """
    payments = drop_nulls(Warehouse(spark, source).payments(), "txn_id")
    duplicate_ids = materialize(
        payments.groupBy("txn_id").count().where("count > 1"), "repeated-ids"
    )
    variants = (
        salted_lookup_join(payments, duplicate_ids, "txn_id", "left_semi")
        .groupBy(*SCREENING_COLUMNS)
        .agg(
            *aggregate_measures("txns", "alerts"),
            count("loaded_at").alias("dated_loads"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
    txn_summary = variants.groupBy("txn_id").agg(
        F.sum("txns").alias("row_count"),
        count("*").alias("variants"),
        count_distinct(week_start("txn_ts")).alias("week_count"),
        count_distinct("client_id").alias("client_count"),
        *roll_up_measures("alerts", "dated_loads"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    load_times_differ = expr(
        "first_loaded < last_loaded OR dated_loads NOT IN (0, row_count)"
    )
    kind = (
        when(col("variants") > 1, "conflict")
        .when(load_times_differ, "reload")
        .otherwise("copy")
    )
    return txn_summary.select(
        "txn_id",
        "row_count",
        "variants",
        kind.alias("kind"),
        "week_count",
        "client_count",
        "alerts",
        "first_loaded",
        "last_loaded",
    )
