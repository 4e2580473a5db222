"""Build, store and compare dashboard snapshots, which are tables of ``(section, payload)`` rows.

Computed payloads are JSON. Curated payloads are maintained manually, need not be JSON and are
never modified. A snapshot has a fixed list of sections, each bounded in size by its date range.
"""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    flatten,
    lit,
    map_concat,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tallywatch.functions.json_text import (
    canonicalize_json,
    extract_json_number,
    quote_json_string,
    parse_json_variant,
)
from tallywatch.functions.labels import display_order
from tallywatch.operators.joins import union_all
from tallywatch.plans.dashboard.sections import collect_by_ordinal, nest_bands
from tallywatch.sources.files import FileSystem
from tallywatch.sources.schemas import schema_ddl
from tallywatch.sources.stored import Version, VersionedFolder

# All dashboard sections in document order, followed by the manually curated subset.
SECTIONS = (
    "lastUpdated",
    "monthlyTrend",
    "weeklyAlert",
    "weeklySegment",
    "weeklyRfi",
    "weeklyFraud",
    "fraudTrendFull",
    "fraudRecall",
    "amountBand",
    "targets",
    "topRulesByWeek",
    "takeaways",
    "nextInitiatives",
)
CURATED_SECTIONS = (
    "weeklyFraud",
    "fraudRecall",
    "targets",
    "takeaways",
    "nextInitiatives",
)

CURRENT_DOCUMENT = "current.json"

_DATE_STAMP_SECTION = "lastUpdated"
_NESTED_SECTION = "amountBand"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_ROWS_SCHEMA = "array<map<string, variant>>"
_SEGMENTS_SCHEMA = f"array<struct<name: variant, rows: {_ROWS_SCHEMA}>>"


def serialise(section_dfs: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Serialise each computed section to a ``(section, payload)`` row."""
    return union_all(
        *(_serialise_section(name, df, as_of) for name, df in section_dfs.items())
    )


def build_snapshot(
    computed_df: DataFrame, previous_df: DataFrame, as_of: date
) -> DataFrame:
    """Combine the computed payloads with the date stamp and the previous curated sections."""
    date_stamp_df = previous_df.sparkSession.range(1, numPartitions=1).select(
        lit(_DATE_STAMP_SECTION).alias("section"),
        lit(json.dumps(as_of.isoformat())).alias("payload"),
    )
    return carry_forward_curated(previous_df, union_all(date_stamp_df, computed_df))


def carry_forward_curated(previous_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union the curated sections of ``previous_df`` with all other sections of ``new_df``."""
    is_curated = col("section").isin(*CURATED_SECTIONS)
    return (
        normalise_sections(previous_df)
        .where(is_curated)
        .unionByName(new_df.where(~is_curated))
    )


def normalise_sections(snapshot_df: DataFrame) -> DataFrame:
    """Return exactly one row per section in ``SECTIONS``.

    Missing sections get a null payload. Duplicates keep the lexicographically greatest payload.
    """
    expected_df = snapshot_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(SECTIONS))).alias("section")
    )
    combined_df = union_all(
        snapshot_df.where(col("section").isin(*SECTIONS)), expected_df
    )
    return combined_df.groupBy("section").agg(F.max("payload").alias("payload"))


def to_json_document(snapshot_df: DataFrame) -> DataFrame:
    """Return one row with the snapshot as a JSON object, quoting non-JSON payloads as strings."""
    is_json = parse_json_variant("payload").isNotNull()
    value = coalesce(
        when(is_json, col("payload")), quote_json_string("payload"), lit("null")
    )
    members_df = snapshot_df.select(
        display_order("section", SECTIONS).alias("ordinal"),
        concat_ws(": ", quote_json_string("section"), value).alias("member"),
    )
    body = array_join(collect_by_ordinal("member")["member"], ",\n")
    return members_df.agg(concat(lit("{\n"), body, lit("\n}")).alias("document"))


def write_snapshot(
    snapshot_df: DataFrame, folder: VersionedFolder, label: str
) -> Version:
    """Atomically write a new version with the JSON ``document`` and the ``sections`` table."""
    with folder.new_version(label) as version:
        snapshot_df.write.parquet(f"{version.path}/sections")
        to_json_document(snapshot_df).write.text(f"{version.path}/document")
    publish_current_document(snapshot_df.sparkSession, folder)
    return version


def publish_current_document(spark: SparkSession, folder: VersionedFolder) -> None:
    """Copy the latest document to a fixed path, for consumers that cannot list directories."""
    if latest := folder.latest():
        fs = FileSystem(spark, folder.root)
        document_dir = f"{latest.path}/document"
        part_files = (
            name for name in fs.names_in(document_dir) if name.startswith("part-")
        )
        text = "".join(fs.read_text(f"{document_dir}/{name}") for name in part_files)
        fs.keep_text(f"{folder.root}/{CURRENT_DOCUMENT}", text)


def read_snapshot(spark: SparkSession, version: Version) -> DataFrame:
    """Read the sections table of a stored version."""
    return spark.read.schema(schema_ddl("previous_snapshot")).parquet(
        f"{version.path}/sections"
    )


def flatten_snapshot(snapshot_df: DataFrame) -> DataFrame:
    """Flatten payloads to one numeric or text value per section, row ``ordinal`` and ``field``."""
    rows_df = snapshot_df.select(
        "section", posexplode(_parse_payload_rows()).alias("position", "row")
    )
    values_df = rows_df.select(
        "section", "position", explode("row").alias("field", "value")
    )
    number_value = extract_json_number("value")
    return values_df.select(
        "section",
        (col("position") + 1).alias("ordinal"),
        "field",
        number_value.alias("number_value"),
        when(number_value.isNull(), col("value").cast("string")).alias("text_value"),
    )


def diff_sections(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each section of ``new_df`` with its ``entries`` count and a ``changed`` flag."""
    before_df = normalise_sections(old_df).select(
        "section", canonicalize_json("payload").alias("before")
    )
    return new_df.join(before_df, "section").select(
        "section",
        size(_parse_payload_rows()).cast("bigint").alias("entries"),
        (~canonicalize_json("payload").eqNullSafe(col("before"))).alias("changed"),
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each section's rows that appear in only one of the two snapshots.

    ``entry`` holds the row as JSON, and ``side`` is ``old`` or ``new``. A payload that cannot be
    parsed into rows counts as one entry, and a missing section has none.
    """
    raw_entry = _wrap_scalar(col("payload").cast("variant"))
    entries = coalesce(
        when(parse_json_variant("payload").isNotNull(), _parse_payload_rows()),
        raw_entry,
    )
    before_df, after_df = (
        df.where("payload IS NOT NULL")
        .select("section", explode(entries).alias("row"))
        .select("section", to_json("row").alias("entry"))
        for df in (normalise_sections(old_df), new_df)
    )
    return union_all(
        before_df.exceptAll(after_df).select(
            "section", lit("old").alias("side"), "entry"
        ),
        after_df.exceptAll(before_df).select(
            "section", lit("new").alias("side"), "entry"
        ),
    )


def summarise(snapshot_df: DataFrame) -> DataFrame:
    """Return each computed section's row count, first and last start date, and rule count."""
    parsed_df = snapshot_df.where(
        ~col("section").isin(_DATE_STAMP_SECTION, *CURATED_SECTIONS)
    ).withColumn("rows", _parse_payload_rows())
    start_dates = concat(_texts("week_start"), _texts("period_start")).cast(
        "array<date>"
    )
    return parsed_df.select(
        "section",
        size("rows").cast("bigint").alias("entries"),
        array_min(start_dates).alias("first_start"),
        array_max(start_dates).alias("last_start"),
        size(array_distinct(_texts("rule_id"))).cast("bigint").alias("rules"),
    )


def _serialise_section(name: str, section_df: DataFrame, as_of: date) -> DataFrame:
    if name == _NESTED_SECTION:
        content_df = nest_bands(section_df, as_of).select(struct("*").alias("content"))
    else:
        content_df = section_df.agg(
            collect_by_ordinal(*section_df.drop("ordinal").columns).alias("content")
        )
    payload = to_json("content", _KEEP_NULLS_OPTIONS)
    return content_df.select(lit(name).alias("section"), payload.alias("payload"))


def _parse_payload_rows() -> Column:
    """Parse ``payload`` into an array of maps, treating date stamps and curated text as scalars."""
    section = col("section")
    content = parse_json_variant("payload")
    return (
        when(
            section.isin(*CURATED_SECTIONS),
            _wrap_scalar(col("payload").cast("variant")),
        )
        .when(section == _DATE_STAMP_SECTION, _wrap_scalar(content))
        .when(section == _NESTED_SECTION, _unnest_bands(content))
        .otherwise(try_variant_get(content, "$", _ROWS_SCHEMA))
    )


def _wrap_scalar(value: Column) -> Column:
    return array(create_map(lit("value"), value))


def _unnest_bands(content: Column) -> Column:
    period = try_variant_get(content, "$.period", "variant")
    segments = try_variant_get(content, "$.segments", _SEGMENTS_SCHEMA)

    def flatten_segment(segment: Column) -> Column:
        shared_fields = create_map(
            lit("seg_label"), segment["name"], lit("period_label"), period
        )
        return transform(segment["rows"], lambda row: map_concat(shared_fields, row))

    return flatten(transform(segments, flatten_segment))


def _texts(field: str) -> Column:
    return array_compact(transform("rows", lambda row: row[field].cast("string")))
