"""Customer tiers, amount bands and display order."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, array_position, get, lit, when

from tallywatch import policy
from tallywatch.functions import ColumnOrName, as_column


def detailed_tier(segment: ColumnOrName) -> Column:
    """Map a segment (case-sensitive) to ``ENT``, ``T1`` or ``T24``; ``OTH`` if unmatched or null."""
    segment = as_column(segment)
    return (
        when(segment.contains(policy.ENTERPRISE_SUBSTRING), "ENT")
        .when(segment == policy.T1_SEGMENT, "T1")
        .when(segment.isin(*policy.T24_SEGMENTS), "T24")
        .otherwise("OTH")
    )


def reporting_tier(tier: ColumnOrName) -> Column:
    """Map a detailed tier to its weekly reporting tier: ``ENT`` and ``T1`` become ``ENT_T1``."""
    tier = as_column(tier)
    return when(tier.isin("ENT", "T1"), "ENT_T1").otherwise(tier)


def funnel_labels(tier: ColumnOrName) -> Column:
    """Return an array of all funnel labels that cover a detailed tier; labels can overlap."""
    tier = as_column(tier)
    labels = [
        when(tier.isin(*tiers), label) for label, tiers in policy.FUNNEL_LABELS.items()
    ]
    return array_compact(array(*labels))


def amount_band(amount: ColumnOrName = "amount_usd") -> Column:
    """Bucket an amount into a ``band``. Lower bounds are inclusive; negatives go in the first."""
    band_index = sum(
        (as_column(amount) >= edge).cast("int") for edge in policy.BAND_EDGES
    )
    return get(lit(list(policy.BANDS)), band_index).alias("band")


def display_order(label: ColumnOrName, labels: Iterable[str]) -> Column:
    """Return the 1-based position of ``label`` in ``labels``, or 0 if it is not listed."""
    return array_position(lit(list(labels)), as_column(label))
