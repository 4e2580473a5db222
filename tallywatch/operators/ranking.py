"""Rankings and running totals that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, first, lit, spark_partition_id

from tallywatch.functions import ColumnOrName, as_column
from tallywatch.operators.joins import union_all
from tallywatch.sources import materialize


def with_row_number(
    df: DataFrame, *order: ColumnOrName, name: str = "ordinal"
) -> DataFrame:
    """Add a 1-based row number. Use only on final reports bounded by the calendar or a limit."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task emits only its local top ``k``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, ranked from 1 in ``rank_col``.

    Spark also applies the group limit before the shuffle, so hot groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **values: ColumnOrName,
) -> DataFrame:
    """Add running totals within groups of any size, or over all rows if ``keys`` is empty.

    Each entry in ``values`` adds a running total column and a group total column prefixed with
    ``final_``. ``order`` must be unique within a group. Summing a literal 1 gives a rank.

    Groups are range-partitioned into evenly sized slices, which are summed independently. Each
    slice starts with an extra offset row containing the totals of all preceding slices.
    """
    with_values = df.withColumns(
        {name: as_column(value) for name, value in values.items()}
    )
    partitioned = with_values.repartitionByRange(*keys, *order)
    # Range boundaries are sampled, so materialize to make both reads below see the same slices.
    sliced = materialize(
        partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc_nulls_last("_is_lead"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {name: F.sum(name).over(running_window) for name in values}
    group_totals = {
        f"final_{name}": first(f"final_{name}").over(running_window) for name in values
    }
    summed = union_all(
        sliced, _build_slice_offset_rows(sliced, keys, list(values))
    ).withColumns(running_totals | group_totals)
    return summed.where("_is_lead IS NULL").drop("_slice", "_is_lead")


def _build_slice_offset_rows(
    sliced: DataFrame, keys: Sequence[str], value_cols: list[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sliced.groupBy(*keys, "_slice").agg(
        lit(True).alias("_is_lead"),
        *(F.sum(F.sum(name)).over(preceding_slices).alias(name) for name in value_cols),
        *(
            F.sum(F.sum(name)).over(all_slices).alias(f"final_{name}")
            for name in value_cols
        ),
    )
