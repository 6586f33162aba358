"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, null and empty texts, repeated rows and null ids."""
    passage = " ".join(words(1, 40))
    base = words(2, 300)
    near = list(base)
    near[150] = "changed"
    texts = [
        " ".join(base), " ".join(base), " ".join(near), None, "", "  \t\n", "one", "two words", passage,
        " ".join(words(3, 60)) + " " + passage + " " + " ".join(words(4, 60)), " ".join(words(5, 30)) + "\n" + passage,
        "a " * 5000, "x" * 20_000, "\n".join(["same line here"] * 40), "# * $ % & | < > " * 20,
        "été ß 日本語   \x1c 👍🏽 <|endoftext|>  end", " ".join(words(6, 20_000)),
        *(" ".join(words(100 + i, 80)) for i in range(20)),
    ]
    made = [(i, text, "en", (None, "b", "a", "hot")[min(3, i % 7)], len(text or "")) for i, text in enumerate(texts)]
    return made + [made[0], made[7], (None, " ".join(base), None, "a", 0), (None, "null id", None, None, None)]


def frame(spark, data=None, extra: bool = False):
    """A DataFrame of the rows; ``extra`` adds columns whose names operators might use themselves."""
    docs = spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(3)
    if extra:
        for name in ("row", "doc", "size", "kept", "fingerprint", "body", "shard", "order", "id", "_metadata"):
            docs = docs.selectExpr("*", f"'own' as `{name}`")
    return docs
