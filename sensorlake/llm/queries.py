"""The corpus operators applied to a data folder, as jobs of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import byte_bpe, exact_dedup, licenses, minhash, mixing, prefix_tree, privacy, quality, repeats, simhash, token_counts, token_files, whitening
from sensorlake.session import new_run_dir
from sensorlake.tables import read_table


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document under the host-level quality rules."""
    return quality.document_verdicts(read_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each group that stays."""
    return exact_dedup.mark_copies(read_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it belongs to."""
    return simhash.mark_near_copies(read_table(spark, base_dir, "documents"), shingle_words=3, max_distance=3)


def weighted_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights 1, 2, 3 in turn takes."""
    return mixing.mix_plan(read_table(spark, base_dir, "documents"), weights=[1, 2, 3], most_repeats=3)


def encoded_documents(spark: SparkSession, base_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ranks = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, base_dir, "documents"), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_per_document(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_documents(read_table(spark, base_dir, "documents"), path, limit=512)


def token_file_index(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids as compressed files and read back each one's place and checksum."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_run_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, base_dir, "documents"), folder, path, end_id=1)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pseudonymised_documents(spark: SparkSession, base_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data exchanged for pseudonyms of the same format."""
    return privacy.pseudonymise(read_table(spark, base_dir, "documents"), key)


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and statements in every document, with their places and labels."""
    return licenses.label_documents(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat in the corpus."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles agree in 85 % or more, by connected component."""
    found = minhash.mark_near_copies(read_table(spark, base_dir, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding, in steps of 1/256, on the first four principal components at unit deviation."""
    vectors = read_table(spark, base_dir, "embeddings").where(F.forall("embedding", lambda c: F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    return whitening.whiten(vectors.select("vec_id", steps.alias("vector")), "vector", count=4)\
        .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tree of beginnings when every conversation continues the first of its twenty after 0 to 3 turns."""
    base = F.col("conv_id") - F.col("conv_id") % 20
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    nodes = prefix_tree.prefix_nodes(read_table(spark, base_dir, "conversations"), base, shared, most_shared=3)
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
