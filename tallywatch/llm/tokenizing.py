"""Broadcast a ``tokenizers`` vocabulary for use in Spark tasks."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallywatch.llm.kernels.ragged import Ragged
from tallywatch.llm.kernels.tokens import encoder_for


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that has one"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class DocumentTokenizer:
    """Tokenizer that appends ``end_id`` to each document.

    The tokenizer file is broadcast, so executors do not need a local copy. Special-token strings in
    a document are encoded as special tokens (the library default) unless ``specials_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        end_id: int,
        file: str | None = None,
        specials_as_text: bool = False,
    ):
        definition = Path(file or default_tokenizer_file()).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_limit = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._definition = spark.sparkContext.broadcast(definition)
        self._specials_as_text = specials_as_text

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each full text, followed by ``end_id``."""
        encoder = encoder_for(self._definition.value, self._specials_as_text)
        return encoder.encode(texts, self.end_id)
