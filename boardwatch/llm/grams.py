"""Hashes of word sequences, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import xxhash

#: Characters of texts hashed together.
CHARACTERS_HELD = 4_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z lower-cased, split at ASCII white space), and the number of words of each text."""
    words = [text.encode().lower().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, int(counts.sum())), counts


def longer(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of each sequence with one more word behind it."""
    mixed = (grams ^ grams >> np.uint64(32)) * _FACTOR
    mixed = (mixed ^ mixed >> np.uint64(29)) + words
    return (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)


def narrow(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the smallest type that holds them: up to 16 bits, a stable sort takes linear time."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of `size` words: position of the text, and hash. A shorter text is one run."""
    words, counts = word_hashes(texts)
    of_text, runs = np.repeat(np.arange(len(texts)), counts), words
    for k in range(1, size):
        runs = longer(runs[:-1], words[k:]) if len(runs) > 1 else runs[:0]
    whole = of_text[:len(runs)] == of_text[size - 1:size - 1 + len(runs)]
    owners, hashes = [of_text[:len(runs)][whole]], [runs[whole]]
    ends = np.cumsum(counts)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        run = words[ends[i] - counts[i]:ends[i] - counts[i] + 1]
        for word in words[ends[i] - counts[i] + 1:ends[i]]:
            run = longer(run, word)
        owners.append(np.array([i]))
        hashes.append(run)
    owner, hashed = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(hashed)
    order = order[np.argsort(narrow(owner)[order], kind="stable")]
    owner, hashed = owner[order], hashed[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
    return owner[new], hashed[new]


def batches_of(texts: list[str]) -> Iterator[slice]:
    """Slices of the list with about CHARACTERS_HELD characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= CHARACTERS_HELD:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
