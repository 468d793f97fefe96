"""Counting a text's tokens without encoding it.

Most of a text consists of words that the vocabulary holds whole.  Before counting,
every vocabulary entry that ends a word is encoded alone; those that come out as one
token are proven.  A word that the tokenizer's own rules turn into proven entries is
counted directly, and only the rest goes through the merges.
"""

from __future__ import annotations

import functools
import json
import re

from pyspark.sql import DataFrame

from playledger.llm.texts import TextFunction, WordMemory, map_texts


class TokenCounter:
    """Counts tokens per word for a tokenizer whose tokens never hold white space."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        t = Tokenizer.from_str(tokenizer)
        self.normalize, self.split, self.model = t.normalizer.normalize_str, t.pre_tokenizer.pre_tokenize_str, t.model
        for space in " \t\n\v\f\r":
            if len(self.split(self.normalize(f"a{space}b"))) != 2 or any(space in s for s, _ in self.split(f"a{space}b")):
                raise ValueError("the tokenizer keeps white space, so words can't be counted alone")
        end = json.loads(tokenizer)["model"].get("end_of_word_suffix") or ""
        own = [v.removesuffix(end) for v in t.get_vocab(with_added_tokens=False) if v.endswith(end)]
        self.proven = {v for v in own if v and len(self.model.tokenize(v)) == 1}
        # Special strings are found in the raw text, before any rule changes it.
        special = sorted((a.content for a in t.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def plain(self, text: str) -> int:
        parts = [part for part, _ in self.split(self.normalize(text))]
        return sum(1 if p in self.proven else len(self.model.tokenize(p)) for p in parts)

    def count(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        if self.special is None or not self.special.search(text):
            return self.plain(text)
        return len(self.special.findall(text)) + sum(self.plain(t) for t in self.special.split(text) if t)


@functools.lru_cache(maxsize=1)
def _known(tokenizer: bytes) -> WordMemory:
    return WordMemory(TokenCounter(tokenizer.decode()).count)


def count_tokens(docs: DataFrame, tokenizer: bytes, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``n_bytes`` and ``n_tokens`` (long) of every whole text.

    ``tokenizer`` is the content of a tokenizers JSON file.  The count equals the length
    of the library's encoding without added special tokens; special strings inside a
    text count as one token each.  Null and empty texts have none.
    """

    def make() -> TextFunction:
        known = _known(tokenizer)
        return lambda texts: {"n_bytes": [len(t) for t in texts], "n_tokens": [sum(map(known.__getitem__, t.split())) for t in texts]}

    return map_texts(docs, make, "n_bytes long, n_tokens long", keep)
