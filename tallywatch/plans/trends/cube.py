"""Drill-down cube of screening outcomes."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    date_format,
    explode,
    inline,
    lit,
    struct,
    trunc,
)

from tallywatch import policy
from tallywatch.functions.dates import utc_day
from tallywatch.functions.labels import amount_band, display_order
from tallywatch.functions.measures import roll_up_measures, aggregate_measures
from tallywatch.functions.numbers import bit_mask
from tallywatch.operators.population import (
    join_client_tiers,
    exclude_accounts,
    filter_monitored,
    drop_nulls,
)
from tallywatch.operators.series import with_subtotal
from tallywatch.sources import Source, Warehouse, materialize

_DIMENSIONS = ["txn_month", "tier", "band", "txn_type"]
_COUNT_COLUMNS = ["txns", "alerts", "rfis", "rejects"]


def outcome_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of outcomes and exact distinct clients by month, detailed tier, band and type.

    Payments are scanned once and pre-aggregated per client and cell. The 16 grouping sets expand
    only tables whose size is bounded by the date range, never payment- or client-level rows. Sums
    are rolled up from the finest-grained cells, and client counts from cell bitmasks.
    """
    warehouse = Warehouse(spark, source)
    measures = [*_COUNT_COLUMNS, "amount_usd"]
    month = trunc(utc_day("txn_ts"), "month").alias("month")
    account_totals = (
        filter_monitored(drop_nulls(warehouse.payments(), "txn_ts"))
        .groupBy("account_id", "client_id", month, amount_band(), "txn_type")
        .agg(*aggregate_measures(*measures))
    )
    client_cells = exclude_accounts(account_totals, warehouse.excluded_accounts).drop(
        "account_id"
    )
    client_cells = join_client_tiers(client_cells, warehouse.client_segments).drop(
        "segment", "tier"
    )
    client_cells = materialize(client_cells, "client-cells")

    cell_totals = client_cells.groupBy(
        "month", "detailed_tier", "band", "txn_type"
    ).agg(*roll_up_measures(*measures))
    cube_totals = (
        _with_month_and_tier(cell_totals)
        .cube(*_DIMENSIONS)
        .agg(*roll_up_measures(*measures))
    )
    cube = cube_totals.fillna(policy.ALL).join(
        _count_distinct_clients(client_cells), _DIMENSIONS, "left"
    )
    return cube.fillna({"clients": 0}).select(
        *_DIMENSIONS, *_COUNT_COLUMNS, "clients", "amount_usd"
    )


def _count_distinct_clients(client_cells: DataFrame) -> DataFrame:
    """Count distinct clients per cube cell using a (band, type) bitmask per client and month."""
    # A null month represents the subtotal across all months.
    mask_counts = (
        drop_nulls(client_cells, "client_id")
        .withColumn("month", explode(array("month", lit(None))))
        .groupBy("client_id", "detailed_tier", "month")
        .agg(bit_or(_cell_bit()).alias("used"))
        .groupBy("month", "detailed_tier", "used")
        .agg(count("*").alias("clients"))
    )
    matched = (
        _with_month_and_tier(mask_counts)
        .select("*", inline(_grouping_bitmasks()))
        .where("used & cells != 0")
    )
    return with_subtotal(
        matched, ["txn_month", "band", "txn_type"], "tier", ["clients"]
    )


def _cell_bit() -> Column:
    band_index = display_order("band", policy.BANDS) - 1
    type_index = display_order("txn_type", policy.MONITORED_TYPES) - 1
    return bit_mask(band_index * len(policy.MONITORED_TYPES) + type_index)


def _grouping_bitmasks() -> Column:
    """Return an array of all (band, type) pairs, including ``ALL``, with their cell bitmasks."""
    cells = list(product(policy.BANDS, policy.MONITORED_TYPES))

    def build_grouping_struct(band: str, txn_type: str) -> Column:
        mask = sum(
            1 << bit_index
            for bit_index, cell in enumerate(cells)
            if band in (cell[0], policy.ALL) and txn_type in (cell[1], policy.ALL)
        )
        fields = {"band": band, "txn_type": txn_type, "cells": mask}
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    groupings = product(
        [*policy.BANDS, policy.ALL], [*policy.MONITORED_TYPES, policy.ALL]
    )
    return array(*(build_grouping_struct(*grouping) for grouping in groupings))


def _with_month_and_tier(df: DataFrame) -> DataFrame:
    month = coalesce(date_format("month", "yyyy-MM"), lit(policy.ALL))
    return df.withColumns({"txn_month": month, "tier": col("detailed_tier")})
