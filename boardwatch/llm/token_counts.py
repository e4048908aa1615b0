"""Token counts of texts under a byte-pair tokenizer, without making token ids.

A word starts as a linked list of symbols; a heap holds the rank of every
adjacent pair that can merge. The lowest rank is popped and merged until none
is left. The count is the number of symbols less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from boardwatch.llm.texts import map_texts

#: Counted words kept by one Python worker; rarer words are counted again.
WORDS_KEPT = 600_000
#: Texts of more tokens than this are marked as over the limit.
TOKEN_LIMIT = 2048


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library would give them, special tokens not added."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE":
            raise ValueError(f"{tokenizer_file} is no byte-pair tokenizer")
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(model["merges"])}
        self.word_end = model.get("end_of_word_suffix") or ""
        # Special strings are tokens of their own wherever a text holds them.
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.first = {s[0] for s in special}
        self.known: dict[str, int] = {}
        self.known_parts: dict[str, int] = {}

    def merge_count(self, word: str) -> int:
        """Tokens of one word, given as the model's symbols."""
        symbols: list[str | None] = list(word)
        n = len(symbols)
        symbols[-1] = word[-1] + self.word_end
        after, before, ranks = list(range(1, n + 1)), list(range(-1, n - 1)), self.ranks
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j] = pair[0] + pair[1], None
            merges += 1
            after[i] = k = after[j]
            after[j] = n
            if k < n:
                before[k] = i
                if (rank := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i, pair))
            if (h := before[i]) >= 0 and (rank := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h, pair))
        return n - merges

    def count_word(self, word: str) -> int:
        """Tokens of a piece of text that holds no space."""
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        total, known = 0, self.known_parts
        for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word):
            count = known.get(part)
            if count is None:
                count = self.merge_count(part)
                if len(known) < WORDS_KEPT and len(part) < 64:
                    known[part] = count
            total += count
        return total

    def count_plain(self, text: str) -> int:
        total, known = 0, self.known
        for word in text.replace("\n", " ").split(" "):
            count = known.get(word)
            if count is None:
                count = self.count_word(word) if word else 0
                if len(known) < WORDS_KEPT and len(word) < 64:
                    known[word] = count
            total += count
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not any(c in text for c in self.first):
            return self.count_plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.count_plain, parts))


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> TokenCounter:
    """The counter of a tokenizer, kept for the tasks that follow in the same worker."""
    made = TokenCounter(tokenizer_file)
    if made.count("a b") != made.count("a") + made.count("b") or made.tokenizer.encode(
            "a b", add_special_tokens=False).ids != [i for w in "ab" for i in made.tokenizer.encode(w, add_special_tokens=False).ids]:
        raise ValueError(f"{tokenizer_file} keeps spaces, so its words can't be counted one by one")
    return made


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text, and mark texts of more than `limit`.

    Returns doc_id, n_bytes (UTF-8), n_tokens, over_limit. The tokenizer must
    drop white space (word-end models do). A null or empty text has no bytes
    and no tokens; repeated rows are counted each for itself; other columns
    play no part.
    """
    def make():
        def counts(ids: list[int], texts: list[str]) -> dict[str, list]:
            tokens = [counter(tokenizer_file).count(t) for t in texts]
            return {"doc_id": ids, "n_bytes": [len(t.encode()) for t in texts], "n_tokens": tokens,
                    "over_limit": [n > limit for n in tokens]}
        return counts

    return map_texts(docs, make, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
