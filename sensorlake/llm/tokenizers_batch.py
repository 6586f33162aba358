"""The tokenizers library on many texts: pieces encoded in batches, each distinct piece once.

Texts are cut at borders across which the tokenizer never joins characters, so the tokens of a
text are those of its pieces.  A batch's new pieces go to the library in calls of about equal
bytes; results stay in a cache of bounded size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache

from tokenizers import Encoding, Tokenizer

#: Bytes of text in one call of the library.
CALL_BYTES = 1 << 18
#: Bytes of text whose pieces are looked up together.
GROUP_BYTES = 1 << 22


@lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the content of its JSON file; Spark runs a worker per core, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def by_bytes(items: Iterable, size: Callable, limit: int) -> Iterator[list]:
    """Consecutive items in lists of about ``limit`` bytes; a larger item has a list of its own."""
    group, total = [], 0
    for item in items:
        if group and total + size(item) > limit:
            yield group
            group, total = [], 0
        group.append(item)
        total += size(item)
    if group:
        yield group


class Pieces:
    """What the tokenizer makes of each piece, reduced to what is asked for by ``result``."""

    def __init__(self, tokenizer: Tokenizer, result: Callable[[Encoding], object], text_of: Callable[[Hashable], str], limit: int = 500_000):
        self.tokenizer, self.result, self.text_of, self.half = tokenizer, result, text_of, limit // 2
        self.younger: dict = {}
        self.older: dict = {}
        self.specials = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, self.specials)) or r"(?!)")

    def look_up(self, pieces: Iterable[Hashable]) -> dict:
        """A dictionary that holds at least the given pieces."""
        if len(self.younger) >= self.half:
            self.younger, self.older = {}, self.younger
        missing = set(pieces).difference(self.younger)
        known = missing.intersection(self.older)
        self.younger.update(zip(known, map(self.older.__getitem__, known)))
        for group in by_bytes(missing - known, len, CALL_BYTES):
            encodings = self.tokenizer.encode_batch_fast(list(map(self.text_of, group)), add_special_tokens=False)
            self.younger.update(zip(group, map(self.result, encodings)))
        return self.younger
