"""Builders for small test corpora. All text is synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' own columns.
CLASHING_COLUMNS = """doc row_key set_id size count first score quality held_out n_words kept length
    start piece rank offset n_tokens component_id removed_lines remaining kind item_id""".split()


def generate_prose(seed: int, num_words: int, per_line: int = 14) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]
    lines = (
        " ".join(tokens[start : start + per_line])
        for start in range(0, num_words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def generate_low_quality_text(seed: int) -> str:
    """Generate prose with one of three noise patterns, selected by the seed."""
    text, suffix = generate_prose(seed, 60), ["###", "!!", " |"][seed % 3]
    return re.sub(
        r"\S+",
        lambda match: match[0] + suffix,
        text.upper() if suffix == "!!" else text,
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace up to ``num_edits`` random words, each with one of four placeholder tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[index] = f"edit{rng.randrange(4)}"
    return " ".join(words)


# Nulls, blanks, duplicate rows and ids, unusual characters, a very long word and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, generate_prose(9004, 30)),
    (9005, generate_prose(9005, 40)),
    (9005, generate_prose(9005, 40)),
    (9005, generate_prose(9006, 25)),
    (-7, "ÄB äb AB ab\x00 \x1c İ 漢字 🙂\r\n\nit's <|endoftext|>  two  gaps "),
    (9007, "x" * 20_000),
    (2**62, generate_prose(9008, 170_000, per_line=60_000)),
]


def make_dataframe(
    spark: SparkSession, records: list[tuple], **schema: pa.DataType
) -> DataFrame:
    columns = {
        name: pa.array([record[index] for record in records], dtype)
        for index, (name, dtype) in enumerate(schema.items())
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_documents_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    df = make_dataframe(spark, records, doc_id=pa.int64(), text=pa.string())
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def make_labels_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    df = make_dataframe(spark, records, doc_id=pa.int64(), quality=pa.int32())
    return df.withColumn("text", lit("extra"))


def make_benchmark_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    df = make_dataframe(spark, records, item_id=pa.int64(), text=pa.string())
    return df.withColumn("doc_id", lit("extra"))


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def token_ids_crc32(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def connect_duckdb(corpus_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each corpus table in ``corpus_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.read_parquet(str(corpus_dir / f"{name}.parquet")).create_view(name)
    return connection
