"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.chunks import CHUNK
from sensorlake.llm.tables import text_or_empty
from sensorlake.llm.tokenizers_batch import GROUP_BYTES, Pieces, by_bytes, load_tokenizer


@lru_cache(maxsize=2)
def _lengths(definition: str) -> Pieces:
    return Pieces(load_tokenizer(definition), len, str)


def count_tokens(definition: str, texts: list[str]) -> Iterator[int]:
    """Tokens of every text under a byte-level tokenizer.

    Strings of special tokens inside a text are one token each, as the library has it by default;
    they also end the piece of text before them.
    """
    lengths = _lengths(definition)
    for group in by_bytes(texts, len, GROUP_BYTES):
        parts = [lengths.special.split(text) if any(s in text for s in lengths.specials) else (text,) for text in group]
        pieces = [list(chain.from_iterable(map(CHUNK.findall, part))) for part in parts]
        found = lengths.look_up(chain.from_iterable(pieces))
        for part, own in zip(parts, pieces):
            yield sum(map(found.__getitem__, own)) + len(part) - 1


def token_count(definition: str, text: Column) -> Column:
    """Column with the number of tokens; ``definition`` is the content of a tokenizer's JSON file."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(definition, texts.to_pylist()), pa.int64())

    return count(text)


def count_documents(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document; a null text counts as empty."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    body = text_or_empty()
    counted = docs.select("doc_id", F.octet_length(body).cast("long").alias("n_bytes"), token_count(definition, body).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
