"""Parse the rule engine's evaluation log: JSON payloads with nested JSON strings in each result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    posexplode,
    posexplode_outer,
    regexp_extract,
    struct,
    when,
)

from tallywatch.functions.json_text import parse_json_object
from tallywatch.operators.joins import estimated_bytes, lookup_join
from tallywatch.operators.versions import get_verification_rules

PAYLOAD_SCHEMA = """struct<
    transactionId: string,
    elapsedMs: string,
    results: array<struct<errMessage: string, ruleId: string, ruleName: string>>
>"""
MESSAGE_SCHEMA = "struct<hit: string, ruleId: string>"

# Fast path for the compact format the engine uses for most messages. A regex match is several
# times cheaper than JSON parsing, which is the fallback for all other messages.
_PLAIN_MESSAGE_PATTERN = r'\A\{"hit":(?:true|false),"ruleId":"([\w-]+)"\}\z'

# A \u escape of a letter, digit or backslash: the only way to encode "true" without the literal.
_ESCAPED_ASCII_PATTERN = r"\\u00[3567]"

# Spark's minimum file split is 4 MB, so a log below this size per core leaves half the cores idle.
_BYTES_PER_CORE = 2 * 1024 * 1024


def parse_payloads(evaluations: DataFrame) -> DataFrame:
    """Parse each evaluation's payload into ``txn_id``, ``elapsed`` (a string) and ``results``.

    The raw ``payload`` is kept only where ``is_readable`` is false.
    """
    parsed = parse_json_object("payload", PAYLOAD_SCHEMA)
    return (
        _repartition_if_small(evaluations)
        .withColumn("parsed", parsed)
        .selectExpr(
            "eval_ts",
            "parsed IS NOT NULL AS is_readable",
            "IF(parsed IS NULL, payload, NULL) AS payload",
            "parsed.transactionId AS txn_id",
            "parsed.elapsedMs AS elapsed",
            "parsed.results AS results",
        )
    )


def extract_evaluated_txn_ids(evaluations: DataFrame) -> DataFrame:
    """Return ``eval_ts`` and ``txn_id`` where the id is not null, without parsing the results."""
    parsed = parse_json_object("payload", "struct<transactionId: string>")
    df = _repartition_if_small(evaluations).withColumn("parsed", parsed)
    return df.selectExpr("eval_ts", "parsed.transactionId AS txn_id").where(
        "txn_id IS NOT NULL"
    )


def explode_results(payloads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each payload's results into one row per element, with a 1-based ``slot`` index.

    With ``keep_empty``, a payload with no results produces one row with a null ``slot``.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    exploded = payloads.select("*", explode_fn("results").alias("position", "element"))
    return exploded.withColumns(
        {
            "slot": col("position") + 1,
            "outer_rule_id": col("element.ruleId"),
            "rule_name": col("element.ruleName"),
            "message": col("element.errMessage"),
        }
    ).drop("results", "position", "element")


def parse_result_messages(results: DataFrame) -> DataFrame:
    """Parse each result's message and add ``rule_id``, ``message_ok`` and ``is_hit``.

    The message identifies the rule that ran; the result's outer rule id often refers to a wrapper.
    """
    message = col("message")
    is_plain = col("plain_rule") != ""
    plain_verdict = struct(
        when(message.startswith('{"hit":true'), "true").alias("hit"),
        col("plain_rule").alias("ruleId"),
    )
    message_to_parse = when(~is_plain & message.contains("}"), message)
    return (
        results.withColumn(
            "plain_rule", regexp_extract(message, _PLAIN_MESSAGE_PATTERN, 1)
        )
        .withColumn("verdict", parse_json_object(message_to_parse, MESSAGE_SCHEMA))
        .withColumn("verdict", when(is_plain, plain_verdict).otherwise(col("verdict")))
        .selectExpr(
            *results.columns,
            "verdict.ruleId AS rule_id",
            "verdict IS NOT NULL AS message_ok",
            "verdict.hit <=> 'true' AS is_hit",
        )
    )


def extract_rule_hits(evaluations: DataFrame) -> DataFrame:
    """Return ``eval_ts``, ``txn_id``, ``rule_id`` and ``rule_name`` for hits with a rule id."""
    results = explode_results(
        parse_payloads(_prefilter_possible_hits(evaluations, "payload"))
    )
    hits = parse_result_messages(_prefilter_possible_hits(results, "message")).where(
        "is_hit"
    )
    return hits.select("eval_ts", "txn_id", "rule_id", "rule_name").where(
        "rule_id IS NOT NULL"
    )


def extract_verification_hits(evaluations: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the hits of rules that have a current version requiring verification."""
    hits = extract_rule_hits(evaluations)
    rules = get_verification_rules(versions).select("rule_id")
    return lookup_join(hits, rules, "rule_id", "left_semi").select(*hits.columns)


def _prefilter_possible_hits(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose JSON cannot contain ``true``, a cheap check that avoids parsing most rows."""
    has_escapes = col(column).contains("\\u00") & col(column).rlike(
        _ESCAPED_ASCII_PATTERN
    )
    return df.where(col(column).contains("true") | has_escapes)


def _repartition_if_small(evaluations: DataFrame) -> DataFrame:
    """Repartition a batch log too small to be split by file size. Larger logs are not shuffled."""
    num_cores = evaluations.sparkSession.sparkContext.defaultParallelism
    if (
        evaluations.isStreaming
        or estimated_bytes(evaluations) > num_cores * _BYTES_PER_CORE
    ):
        return evaluations
    return evaluations.repartition(num_cores)
