"""Pseudonymize PII and credentials with keyed surrogates, using only built-in Spark functions.

Each entity maps to one surrogate across the corpus, regardless of formatting. Distinct entities get
distinct surrogates, and no generated surrogate collides with an entity in the corpus. Given names
are exempt from the last rule: they are permuted within the same script and gender.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tallywatch.llm import entities
from tallywatch.llm.documents import select_keyed_texts, join_findings
from tallywatch.llm.expressions import let
from tallywatch.llm.surrogate_values import (
    format_surrogate,
    canonicalize_entity,
    generate_surrogate,
    substitute_given_name,
)
from tallywatch.operators.joins import salted_lookup_join, union_all
from tallywatch.sources import materialize, temporary_tables

_MAX_ATTEMPTS = 40


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Return each document's pseudonymized ``text``, replacement count and ``kinds`` in text order.

    Detects email, IP and MAC addresses, phone, card, bank account and social security numbers,
    secrets such as tokens and private keys, and the names described in
    :func:`~tallywatch.llm.entities.extract_person_names`. Anyone with the ``key`` can test guesses
    of the original values, and the key appears in query plans, so treat both as sensitive.

    All other text is unchanged, and null text stays null. IDs may be null or duplicated, and
    identical texts produce identical results. Empty input returns no rows.
    """
    with temporary_tables(docs.sparkSession) as materialize_result:
        mentions = materialize(find_mentions(docs), "mentions")
        surrogates = assign_surrogates(mentions.where("kind != 'given_name'"), key)
        kind, original = col("kind"), col("written")
        surrogate = when(kind == "given_name", substitute_given_name(original, key))
        surrogate = surrogate.otherwise(
            format_surrogate(kind, col("surrogate"), original)
        )
        replacement = struct("place", "kind", concat("lead", surrogate).alias("text"))
        per_document = (
            salted_lookup_join(mentions, surrogates, ["kind", "entity"])
            .groupBy("row_key")
            .agg(
                sort_array(collect_set(replacement)).alias("replacements"),
                collect_set(when(kind.isin("given_name", "surname"), original)).alias(
                    "names"
                ),
            )
        )
        per_document = materialize_result(per_document, "replacements")

    text = col("doc.text")
    replacements = col("replacements")
    segments = split(text, entities.build_mention_pattern(col("names")))
    parts = zip_with(
        segments, replacements["text"], lambda seg, repl: concat_ws("", seg, repl)
    )
    kinds = coalesce(replacements["kind"], array())
    return join_findings(docs.select("doc_id", "text"), per_document).select(
        "doc.doc_id",
        when(replacements.isNull(), text).otherwise(concat_ws("", parts)).alias("text"),
        size(kinds).alias("n_entities"),
        kinds.alias("kinds"),
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention with its ``kind``, ``entity`` and per-document index ``place``."""
    text = col("text")

    def extract_mentions(names):
        matches = regexp_extract_all(text, entities.build_mention_pattern(names), 0)
        return when(
            (size(names) > 0) | entities.may_contain_entity_format(text), matches
        )

    exploded = posexplode(
        let(entities.extract_person_names(text), extract_mentions)
    ).alias("place", "mention")
    parsed = inline(array(entities.parse_mention(col("mention"))))
    mentions = (
        select_keyed_texts(docs)
        .select("row_key", exploded)
        .select("row_key", "place", parsed)
    )
    return mentions.withColumn(
        "entity", canonicalize_entity(col("kind"), col("written"))
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign each (``kind``, ``entity``) a unique ``surrogate`` that collides with no real entity.

    Each attempt generates candidates for all pending entities. If several get the same unused
    value, the entity that sorts first keeps it. The rest are retried, along with any whose
    candidate was already in use.
    """
    pending = materialize(mentions.select("kind", "entity").distinct(), "entities")
    in_use = [pending.select("kind", lower("entity").alias("surrogate"))]
    assigned = []
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("entity")
    )
    for attempt in range(_MAX_ATTEMPTS):
        surrogate = generate_surrogate(col("kind"), col("entity"), key, attempt)
        candidates = union_all(pending.withColumn("surrogate", surrogate), *in_use)
        candidates = candidates.withColumn(
            "won", row_number().over(collision_window) == 1
        )
        candidates = materialize(candidates.where("entity IS NOT NULL"), "claims")
        assigned.append(candidates.where("won").drop("won"))
        in_use.append(assigned[-1].drop("entity"))
        pending = candidates.where("NOT won").select("kind", "entity")
        if pending.isEmpty():
            return union_all(*assigned)
    raise RuntimeError(
        f"some entities found no free stand-in in {_MAX_ATTEMPTS} attempts"
    )
