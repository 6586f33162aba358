"""Quality rules that weigh a document's own failure with its host's record.

Each document is measured and held against a few rules.  How far it breaks a rule is its degree of
failure: 1 at the rule's limit.  Failures are also added up per host (the document's source).  A
host with few documents says little about itself, so its failure rate is shrunk towards the rate
usual among all hosts by a beta prior whose two parameters are estimated from the hosts' own rates.

The rate sets the degree that a host's documents may reach: strong failures go on any host, mild
ones only on hosts known for them.  A document does not count as evidence against its own host.
Documents that break a base rule go everywhere; documents that break no rule always stay.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import WORD, numbered, stored, text_or_empty, without_rows, written

#: Degree of failure per rule; above 1 the rule is broken.  A share of lines is measured by its odds.
DEGREES = {
    "symbols": "try_divide(10 * n_symbols, n_words)",
    "repeated_lines": "try_divide(7 * n_dup_lines, 3 * (n_lines - n_dup_lines))",
    "word_length": "greatest(try_divide(word_chars, 15 * n_words), try_divide(2 * n_words, word_chars))",
}

#: Failures above this degree go on any host.
STRONG = 10.0
#: Up to this failure rate a host counts as clean, and only strong failures go.
CLEAN_RATE = 0.01

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _grams(words: str) -> Column:
    """(hash, start) of every three-word window, in the order of their hashes."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    word = lambda i: F.get(F.col(words), i)
    grams = F.transform(starts, lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("i")))
    return F.when(F.size(words) >= 3, F.sort_array(grams))


def _repeated_words(grams: str) -> Column:
    """Number of words inside windows whose hash stands beside an equal one."""
    at = lambda i: F.get(F.col(grams), i)["h"]
    repeated = F.filter(F.col(grams), lambda g, i: F.coalesce(at(i - 1) == g["h"], F.lit(False)) | F.coalesce(at(i + 1) == g["h"], F.lit(False)))
    covered = F.flatten(F.transform(repeated, lambda g: F.array(g["i"], g["i"] + 1, g["i"] + 2)))
    return F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """One row per stored document: its id, place (``row``), source (``host``) and measures.

    ``n_words`` counts runs of characters other than ASCII white space, ``word_chars`` their
    code points, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that
    equal an earlier line, and ``n_repeat_words`` words in three-word windows that the text holds
    more than once.  A null text counts as empty.
    """
    table = numbered(docs, body=text_or_empty()).select("doc.doc_id", "row", F.col("doc.source").alias("host"), "body")
    table = table.withColumns({
        "words": F.regexp_extract_all("body", F.lit(WORD), F.lit(0)),
        "lines": F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": F.length("body") - F.length(F.regexp_replace("body", r"[#*$%&|<>]+", "")),
    })
    table = table.withColumn("grams", _grams("words"))
    return table.select(
        "doc_id", "row", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        _repeated_words("grams").cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def host_tolerances(measured: DataFrame, host_limit: float) -> DataFrame:
    """Per host and rule: the degree of failure that its documents may reach.

    It falls evenly on a logarithmic scale, from ``STRONG`` where ``CLEAN_RATE`` of the host's other
    documents fail to 1 where ``host_limit`` of them do.
    """
    counts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), *(F.count_if(F.expr(degree) > 1).alias(f"n_{name}") for name, degree in DEGREES.items()))
    counts = written(counts, "host-counts")
    tolerances = []
    for name in DEGREES:
        rate = F.col(f"n_{name}") / F.col("n_docs")
        moments = counts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"))
        # The beta distribution with this mean and variance is worth `weight` documents.
        weight = F.greatest(F.lit(1.0), F.least(F.lit(1e6), F.coalesce(F.try_divide(F.expr("mean * (1 - mean)"), F.col("spread")) - 1, F.lit(1e6))))
        prior = moments.select(F.struct("mean", weight.alias("weight"))).scalar()
        # Only documents that fail are held against this, so one failure is the document's own.
        others = F.greatest(F.col(f"n_{name}") - 1, F.lit(0))
        shrunk = (others + prior["mean"] * prior["weight"]) / (F.col("n_docs") - 1 + prior["weight"])
        part = F.try_divide(F.log(host_limit / F.greatest(shrunk, F.lit(CLEAN_RATE))), F.lit(math.log(host_limit / CLEAN_RATE)))
        tolerances.append(F.when(shrunk > host_limit, 1.0).when(shrunk <= CLEAN_RATE, STRONG).otherwise(F.pow(F.lit(STRONG), part)).alias(name))
    return counts.select("host", F.struct(*tolerances).alias("tolerated"))


def judge(measured: DataFrame, host_limit: float = 0.5) -> DataFrame:
    """Add ``kept``: false for a base failure, or a rule failure above what the host is allowed.

    ``measured`` is read several times and should be a written table.  Documents without a
    source form one host of their own.  An empty table gives an empty result.
    """
    hosts = written(host_tolerances(measured, host_limit), "host-tolerances").withColumnRenamed("host", "known_host")
    bad = F.col("base_failed")
    for name, degree in DEGREES.items():
        bad = bad | F.coalesce(F.expr(degree) > F.col("tolerated")[name], F.lit(False))
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("known_host")), "left").withColumn("kept", ~bad).drop("known_host", "tolerated")


def document_verdicts(docs: DataFrame, host_limit: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed`` and ``kept``."""
    measured = written(measure(stored(docs)), "document-measures")
    return judge(measured, host_limit).select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, host_limit: float = 0.5) -> DataFrame:
    """The documents that pass, with all their columns."""
    docs = stored(docs)
    measured = written(measure(docs), "document-measures")
    return without_rows(docs, judge(measured, host_limit).where("not kept"), "rejected-documents")
