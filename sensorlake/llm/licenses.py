"""Finding license statements by diagonal voting.

Texts and license templates are cut into rolling word pairs.  Joining a text's pairs with the
templates' pairs gives points (place in the text, place in the template); points of one copied
passage lie on one diagonal, where the difference of both places is constant.  Diagonals with
enough votes are passages.  Words added or left out move the rest of a passage to a neighbouring
diagonal, so neighbours are merged.  Each merged passage is then verified against its template:
only different places count, in the template's order, and the words that tell licenses and their
versions apart must be among them.

Words get numbers from the templates' own vocabulary, and a pair's hash is made of its two numbers.
That hash is exact: pairs with any other word cannot match and are left out before the join, and
a vote always means equal words.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import text_or_empty, written

#: Phrases that count wherever their words stand one after another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Labels of the licenses that an SPDX tag may name, by their identifier's words.
SPDX = {
    "mit": "mit", "isc": "isc", "apache 2 0": "apache-2.0", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd-3-clause",
    "gpl 2 0": "gpl-2.0", "gpl 3 0": "gpl-3.0", "lgpl 2 1": "lgpl-2.1", "lgpl 3 0": "lgpl-3.0", "agpl 3 0": "agpl-3.0",
    "mpl 2 0": "mpl-2.0", "unlicense": "unlicense", "cc0 1 0": "cc0", "cc by 4 0": "cc-by-4.0", "cc by sa 4 0": "cc-by-sa", "cc by nc 4 0": "cc-by-nc",
}

_PUBLISHED = "public license as published by the free software foundation either version"
#: Statements that count when most of their words are there, and their labels.
STATEMENTS = {
    **{f"spdx license identifier {words}": label for words, label in SPDX.items()},
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties": "bsd",
    "apache license version 2 0 january 2004": "apache-2.0",
    "gnu general public license version 2 june 1991": "gpl-2.0",
    "gnu general public license version 3 29 june 2007": "gpl-3.0",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3.0",
    "gnu affero general public license version 3 19 november 2007": "agpl-3.0",
    f"gnu general {_PUBLISHED} 2 of the license": "gpl-2.0",
    f"gnu general {_PUBLISHED} 3 of the license": "gpl-3.0",
    f"gnu lesser general {_PUBLISHED} 2 1 of the license": "lgpl-2.1",
    f"gnu lesser general {_PUBLISHED} 3 of the license": "lgpl-3.0",
    f"gnu affero general {_PUBLISHED} 3 of the license": "agpl-3.0",
    "mozilla public license version 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "the person who associated a work with this deed has dedicated the work to the public domain": "cc0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work has been released into the public domain": "public-domain",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}

#: Words that tell licenses or versions apart.  A passage needs those that its statement holds, unbroken.
DISTINCTIVE = (
    "apache", "2 0", "mit", "this software", "by nc 4 0", "attribution sharealike", "public domain", "mozilla",
    "gnu general", "gnu lesser", "gnu affero", "version 2 of", "version 3 of", "version 2 1", "version 2 june", "version 3 29", "version 3 19",
    "the software is", "copyright holder nor", "copyright holders", "with or without fee", "free and unencumbered", "this deed",
    "attribution 4 0", "attribution noncommercial", *(f"identifier {words}" for words in SPDX),
)

#: Letters and digits, lower-cased; all other ASCII characters separate words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split(b" ")


class Vocabulary:
    """Numbers from 1 for the words of all templates; 0 stands for any other word."""

    def __init__(self, templates: list[str]):
        self.numbers = {word: n for n, word in enumerate(dict.fromkeys(chain.from_iterable(t.encode().split() for t in templates)), 1)}
        self.size = len(self.numbers) + 1

    def pairs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the word pairs that templates could hold."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        at = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        return at, numbers[at] * self.size + numbers[at + 1]


def scan(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, row, n_words, pairs) of every document."""

    @F.arrow_udf("struct<n_words:long,pairs:array<struct<at:long,pair:long>>>")
    def pairs(texts: pa.Array) -> pa.Array:
        counts, places, hashes = [], [], []
        for text in texts.to_pylist():
            words = list(filter(None, words_of(text)))
            at, pair = vocabulary.pairs(words)
            counts.append(len(words))
            places.append(at)
            hashes.append(pair)
        ends = np.cumsum([0, *map(len, places)]).astype(np.int32)
        flat = [pa.array(np.concatenate([np.empty(0, np.int64), *values])) for values in (places, hashes)]
        points = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(flat, ["at", "pair"]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), points], ["n_words", "pairs"])

    scanned = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), pairs(text_or_empty().cast("binary")).alias("found"))
    return written(scanned.select("doc_id", "row", "found.*"), "license-points")


def needed_pairs(statement: str) -> list[list[int]]:
    """For each distinctive phrase of a statement, the sets of pairs (as bits) of which one must be there."""
    words = statement.split()
    needed = []
    for phrase in map(str.split, DISTINCTIVE):
        places = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        if len(phrase) > 1:
            options = [sum(1 << i + k for k in range(len(phrase) - 1)) for i in places]
        else:  # either pair that holds the word
            options = [1 << pair for i in places for pair in (i - 1, i) if 0 <= pair < len(words) - 1]
        if options:
            needed.append(options)
    return needed


def verified(points: list[tuple[int, int]], n_pairs: int, needed: list[list[int]], drift: int) -> int:
    """Most template places that points (place in the text, place in the template) hit in order.

    From one point to the next the diagonal moves by ``drift`` at most.  0 if needed pairs are missing.
    """
    points = sorted(points)
    distinctive = 0
    for option in chain.from_iterable(needed):
        distinctive |= option
    worth = lambda hit: hit.bit_count() + n_pairs * (hit & distinctive).bit_count()
    hits, most = [], 0
    for i, (at, place) in enumerate(points):
        before = 0
        for j in range(i - 1, -1, -1):
            earlier, lower = points[j]
            if at - earlier >= n_pairs + drift:
                break
            if earlier < at and lower < place and abs(at - place - earlier + lower) <= drift:
                before = max(before, hits[j], key=worth)
        hits.append(before | 1 << place)
        if all(any(hits[i] & option == option for option in options) for options in needed):
            most = max(most, hits[i].bit_count())
    return most


def passages(scanned: DataFrame, vocabulary: Vocabulary, phrases: dict[str, str], statements: dict[str, str], drift: int, coverage: float) -> DataFrame:
    """(row, label, is_phrase, start, score) of every license passage."""
    points = [
        (number, text in phrases, label, len(words) - 1, int(at), int(pair))
        for number, (text, label) in enumerate([*phrases.items(), *statements.items()])
        for words in [text.encode().split()] for at, pair in zip(*vocabulary.pairs(words))]
    templates = scanned.sparkSession.createDataFrame(points, "template int, is_phrase boolean, label string, n_pairs int, place long, pair long")
    spots = scanned.select("row", F.explode("pairs").alias("point")).select("row", "point.*")
    votes = spots.join(F.broadcast(templates), "pair")  # one row for each pair of the fixed templates
    diagonals = votes.groupBy("row", "template", "is_phrase", "label", "n_pairs", (F.col("at") - F.col("place")).alias("start")).agg(F.collect_list("place").alias("places"))

    phrase = diagonals.where("is_phrase and size(places) = n_pairs").select("row", "label", "is_phrase", "start", F.lit(1.0).alias("score"))
    near = Window.partitionBy("row", "template").orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("start").over(near) > drift, F.lit(True)).cast("int")
    merged = diagonals.where("not is_phrase").withColumn("begins", begins).withColumn("passage", F.sum("begins").over(near))
    merged = merged.groupBy("row", "template", "label", "n_pairs", "passage").agg(F.collect_list(F.struct("start", "places")).alias("diagonals"), F.min("start").alias("start"))
    different = F.size(F.array_distinct(F.flatten("diagonals.places")))
    candidates = merged.where(different / F.col("n_pairs") >= coverage)
    needed = [needed_pairs(text) for text in (*phrases, *statements)]

    @F.arrow_udf("long")
    def places_hit(numbers: pa.Array, lengths: pa.Array, diagonals: pa.Array) -> pa.Array:
        return pa.array([
            verified([(d["start"] + place, place) for d in found for place in d["places"]], n_pairs, needed[number], drift)
            for number, n_pairs, found in zip(numbers.to_pylist(), lengths.to_pylist(), diagonals.to_pylist())], pa.int64())

    score = places_hit("template", "n_pairs", "diagonals") / F.col("n_pairs")
    statement = candidates.select("row", "label", F.lit(False).alias("is_phrase"), "start", score.alias("score")).where(F.col("score") >= coverage)
    return phrase.union(statement)


def label_documents(docs: DataFrame, phrases: dict[str, str] = PHRASES, statements: dict[str, str] = STATEMENTS, drift: int = 2, coverage: float = 0.7) -> DataFrame:
    """One row per document with its words, phrase places, labels and the best passage's score.

    Words are runs of ASCII letters, digits and non-ASCII characters.  ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` come from the phrases alone.  Without any passage the labels
    are empty, the places null and the score 0.  A null text counts as empty.
    """
    vocabulary = Vocabulary([*phrases, *statements])
    scanned = scan(docs, vocabulary)
    found = passages(scanned, vocabulary, phrases, statements, drift, coverage)
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    base = F.when(F.col("is_phrase"), F.col("label"))
    place = F.when(F.col("is_phrase"), F.col("start"))
    by_row = found.groupBy("row").agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        joined(F.collect_set(base)).alias("base_labels"), joined(F.collect_set("label")).alias("labels"), F.max("score").alias("score"))
    return scanned.drop("pairs").join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
