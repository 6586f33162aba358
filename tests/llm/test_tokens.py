"""Tokens against the libraries that define them, and the corpus pipeline."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from sensorlake.llm import byte_bpe, token_counts, token_files
from sensorlake.session import new_run_dir
from tests.llm.documents import SCHEMA, frame, rows


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.vocabulary(byte_bpe.read_ranks(path("byte_bpe_multi_50k.tiktoken")))


def test_encoding_equals_the_library(spark, vocabulary):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    expected = Counter()
    for doc_id, text, *_ in rows():
        ids = library.encode_ordinary(text or "")
        expected[doc_id, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode()] += 1
    found = byte_bpe.encode_documents(frame(spark, extra=True), path("byte_bpe_multi_50k.tiktoken")).collect()
    assert Counter((r.doc_id, r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in found) == expected


def test_appending_and_editing_keep_the_encoding_exact(vocabulary):
    whole = b"internationalisation of unbelievably longwordswithoutblanks" * 3
    grown = byte_bpe.Prefixes(vocabulary)
    for i in range(0, len(whole), 7):
        grown.append(whole[i:i + 7])
        assert [vocabulary.texts[t] for t in grown.tokens()] == vocabulary.merge(whole[:i + 7])
    grown.replace(20, 31, b"XY")
    assert [vocabulary.texts[t] for t in grown.tokens()] == vocabulary.merge(whole[:20] + b"XY" + whole[31:])


def test_token_counts(spark):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    data = rows() + [(99, "a  <|endoftext|>  b<|endoftext|>", "en", "a", 0)]
    expected = Counter()
    for doc_id, text, *_ in data:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), n, n > 512] += 1
    found = token_counts.count_documents(frame(spark, data, extra=True), path("byte_bpe_50k.json"))
    assert Counter(map(tuple, found.collect())) == expected


def test_token_files(spark):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    data = [row for i, row in enumerate(rows()) if row[0] is not None and i < 37]
    data.append((98, "The End. Don't, I say: WHY?! <|ENDOFTEXT|> e.g. Été.", "en", "a", 0))
    data.append((99, "The End. <|endoftext|>. Stop, now.", "en", "a", 0))
    folder = new_run_dir(spark, "test-token-files")
    token_files.write_tokens(frame(spark, data, extra=True), folder, path("word_bpe_49k.json"), end_id=1)
    found, start = {r.doc_id: r for r in token_files.read_tokens(spark, folder).collect()}, 0
    assert len(found) == len(data)
    for doc_id, text, *_ in sorted(data, key=lambda row: row[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (found[doc_id].start, found[doc_id].n_tokens, zlib.crc32(found[doc_id].ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_pipeline(spark):
    base_dir = new_run_dir(spark, "test-documents")
    frame(spark).write.parquet(f"{base_dir}/documents.parquet")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base_dir)
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString(), name
    result = corpus_pipeline.run(spark, base_dir).collect()
    good = {hashlib.sha256(text.encode()).hexdigest() for _, text, *_ in rows() if text and len(text.split()) >= 50}
    assert result and {hashlib.sha256(r.decoded).hexdigest() for r in result} <= good
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), base_dir).count() == 0, name


def test_repeated_ids_keep_their_order_and_empty_tables_work(spark):
    import os
    import tempfile

    from sensorlake.llm import token_counts, token_files

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    data = [(i % 3 if i % 4 else None, f"text number {i} " * (i % 5), None, None, 0) for i in range(40)]
    starts = []
    for parts in (1, 5):
        folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
        token_files.write_tokens(frame(spark, data).repartition(parts), folder, path, end_id=1)
        starts.append(sorted((r.start, r.n_tokens, str(r.doc_id), bytes(r.ids)) for r in token_files.read_tokens(spark, folder).collect()))
    assert [s for s, *_ in starts[0]] == [sum(n for _, n, *_ in starts[0][:i]) for i in range(40)]
    assert [row[:3] for row in starts[0]] == [row[:3] for row in starts[1]]
    folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_tokens(frame(spark, []), folder, path, end_id=1)
    assert token_files.read_tokens(spark, folder).count() == 0
    assert token_counts.count_documents(frame(spark, []), path, limit=512).count() == 0
