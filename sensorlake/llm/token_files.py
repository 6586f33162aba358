"""Token ids on disk: a document is one zstandard frame, all frames share one dictionary.

Short documents compress badly alone, but well against a dictionary trained on serialised id
arrays, and each can still be read without its neighbours.  A token folder holds three tables:

* ``dictionary``: its bytes and hash;
* ``packs``: rows of about a megabyte, each with many documents' frames end to end and an index of
  (doc_id, offset, length, n_tokens); files and packs follow ascending ``doc_id``;
* ``starts``: for every pack the number of ids before it in the whole corpus.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm.chunks import Cache
from sensorlake.llm.tables import text_or_empty, written
from sensorlake.llm.tokenizers_batch import by_bytes, load_tokenizer

#: Ids are stored in two bytes; the tokenizer's vocabulary must fit.
STORED = np.dtype("<u2")
PACK_BYTES = 1 << 20
PACKS = "part int, pack int, dictionary string, before long, n_ids long, frames binary, index array<struct<doc_id:long,offset:int,length:int,n_tokens:long>>"


class WordIds:
    """Stored ids of one word.

    A word of Latin letters, with or without marks after it, goes straight to the vocabulary's
    merges.  What normalising makes of each letter is asked from the tokenizer once; this shortcut
    is off if the tokenizer does not keep runs of letters whole and apart from marks.
    """

    #: Letters below this one never combine with their neighbours.
    FIRST_COMBINING = 0x300
    MARKS = punctuation.replace("'", "")  # contractions begin with an apostrophe

    def __init__(self, tokenizer: Tokenizer):
        def parts(text: str) -> list[str]:
            normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)] if tokenizer.pre_tokenizer else [normal]

        found = {letter: parts(letter) for letter in map(chr, range(self.FIRST_COMBINING)) if letter.isalpha()}
        letters = {letter: own[0] for letter, own in found.items() if len(own) == 1}
        every = "".join(letters)
        whole = parts(every + self.MARKS) == ["".join(letters.values()), self.MARKS]
        self.tokenizer, self.merged = tokenizer, tokenizer.model.tokenize
        self.normal = str.maketrans(letters)
        self.plain = re.compile(f"([{every}]+)([{re.escape(self.MARKS)}]*)" if whole else "(?!)").fullmatch

    def __call__(self, word: bytes) -> bytes:
        text = word.decode()
        if match := self.plain(text):
            letters, marks = match.groups()
            tokens = self.merged(letters.translate(self.normal)) + (self.merged(marks) if marks else [])
            ids = [token.id for token in tokens]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}H", *ids)


@lru_cache(maxsize=2)
def _ids(definition: str) -> Cache:
    tokenizer = load_tokenizer(definition)
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("ids of this vocabulary need more than two bytes")
    return Cache(WordIds(tokenizer), limit=800_000)


def encode_words(definition: str, texts: list[bytes], end_id: int) -> Iterator[bytes]:
    """Stored ids of every text and the end id, for tokenizers that treat white space as a border only."""
    ids, end = _ids(definition), np.array([end_id], STORED).tobytes()
    for text in texts:
        yield b"".join(ids.of(text.split())) + end


def train_dictionary(docs: DataFrame, definition: str, end_id: int, documents: int = 1000, characters: int = 8000, size: int = 1 << 16) -> bytes:
    """A dictionary from the first ``characters`` of ``documents`` documents in hash order.

    Only compression depends on this sample, never the ids.  Too little text gives an empty
    dictionary, which compresses each document alone.
    """
    # Chosen by id alone, so that no texts travel but those of the sample.
    chosen = [row.doc_id for row in docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(documents).collect()]
    sample = docs.where(F.col("doc_id").isin(chosen)).select(F.substring(text_or_empty(), 1, characters).alias("body"))
    texts = [row.body.encode() for row in sample.limit(documents).collect()]
    try:
        return zstandard.train_dictionary(size, list(encode_words(definition, texts, end_id))).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode all documents and write a token folder.  

    Null texts count as empty and null ids come first.  Rows that repeat an id are in order of
    their stored ids.  An empty table gives a folder without documents.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    dictionary = train_dictionary(docs, definition, end_id)
    name = sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").write.parquet(f"{folder}/dictionary")

    @F.arrow_udf("struct<n_tokens:long,frame:binary>")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3, **_shared(dictionary))
        ids = list(encode_words(definition, texts.to_pylist(), end_id))
        return pa.StructArray.from_arrays([pa.array([len(x) // STORED.itemsize for x in ids], pa.int64()), pa.array(map(compressor.compress, ids), pa.binary())], ["n_tokens", "frame"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, before = chain.from_iterable(batch.to_pylist() for batch in batches), 0
        for number, group in enumerate(by_bytes(rows, lambda row: len(row["frame"]), PACK_BYTES)):
            ends = np.cumsum([len(row["frame"]) for row in group]).tolist()
            index = [{"doc_id": row["doc_id"], "offset": end - len(row["frame"]), "length": len(row["frame"]), "n_tokens": row["n_tokens"]} for row, end in zip(group, ends)]
            n_ids = sum(row["n_tokens"] for row in group)
            yield pa.RecordBatch.from_pylist([{
                "part": group[0]["part"], "pack": number, "dictionary": name, "before": before, "n_ids": n_ids,
                "frames": b"".join(row["frame"] for row in group), "index": index}], pack_schema)
            before += n_ids

    entry = pa.struct([("doc_id", pa.int64()), ("offset", pa.int32()), ("length", pa.int32()), ("n_tokens", pa.int64())])
    pack_schema = pa.schema([("part", pa.int32()), ("pack", pa.int32()), ("dictionary", pa.string()), ("before", pa.int64()), ("n_ids", pa.int64()), ("frames", pa.binary()), ("index", pa.list_(entry))])
    encoded = docs.select("doc_id", compress(text_or_empty().cast("binary")).alias("ids")).select("doc_id", "ids.*")
    ordered = written(encoded, "encoded-documents").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(pack, PACKS).write.parquet(f"{folder}/packs")

    parts = spark.read.parquet(f"{folder}/packs").groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    start = F.sum("n_part").over(Window.orderBy("part")) - F.col("n_part")
    parts.select("part", start.alias("part_start")).write.parquet(f"{folder}/starts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, ids packed as little-endian 32-bit integers."""
    (stored,) = spark.read.parquet(f"{folder}/dictionary").collect()
    name, dictionary = stored["dictionary"], bytes(stored["content"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(**_shared(dictionary))
        for pack in chain.from_iterable(batch.to_pylist() for batch in batches):
            if pack["dictionary"] != name:
                raise ValueError(f"pack written with dictionary {pack['dictionary']}, found {name}")
            start, index = pack["start"], pack["index"]
            starts = (np.cumsum([0, *(entry["n_tokens"] for entry in index)])[:-1] + start)
            frames = (pack["frames"][entry["offset"]:entry["offset"] + entry["length"]] for entry in index)
            ids = [np.frombuffer(decompressor.decompress(frame), STORED).astype("<u4").tobytes() for frame in frames]
            yield pa.RecordBatch.from_arrays([
                pa.array([entry["doc_id"] for entry in index], pa.int64()), pa.array(starts, pa.int64()),
                pa.array([entry["n_tokens"] for entry in index], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    # One row per part, so that the packs themselves need not move.
    packs = spark.read.parquet(f"{folder}/packs").join(spark.read.parquet(f"{folder}/starts"), "part")
    return packs.select("dictionary", (F.col("part_start") + F.col("before")).alias("start"), "frames", "index").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
