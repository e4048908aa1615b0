"""Licence scans: covered spans of licence texts, by a suffix automaton over their words.

The automaton holds every run of words of all templates: whole licence texts and
the notices that refer to them. Streaming a text
through it gives, at each word, the longest run of template words that ends
there. Long runs of one template that follow each other in the text and in the
template are chained into one covered span. Short phrases that name a licence are matched as they stand.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache
from importlib.resources import files
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from boardwatch.llm.texts import map_texts

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that licences are recognised by when their name is missing, and the label.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation either version 3 of the license or at your option "
    "any later version": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
}
#: Label of each file of licence_texts; cc-by stands for attribution licences with further terms too, as the phrase does.
LICENCE_TEXTS = {
    "apache-2.0": "apache", "artistic-1": "artistic", "bsd-2": "bsd", "bsd-3": "bsd", "cc-by-sa-4.0": "cc-by", "cc0-1.0": "cc0",
    "gfdl-1.2": "gfdl", "gfdl-1.3": "gfdl", "gpl-1": "gpl", "gpl-2": "gpl", "gpl-3": "gpl", "isc": "isc", "lgpl-2": "lgpl",
    "lgpl-2.1": "lgpl", "lgpl-3": "lgpl", "mit": "mit", "mpl-1.1": "mpl", "mpl-2.0": "mpl",
}
#: Matched runs of at least this many words count as covered; a span needs SPAN_WORDS covered ones.
#: Whole licence texts hold everyday phrases as well, so a span of theirs also needs one run of SPAN_WORDS.
RUN_WORDS, SPAN_WORDS = 4, 8
#: Runs of one template at most this many words apart belong to one span, if they stand in the template's order.
GAP_WORDS = 4

#: Every byte that is no ASCII letter, digit or part of a longer character becomes a space; letters become small.
WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


class Span(NamedTuple):
    """Words start to end (exclusive) of a text that a licence's wording covers."""

    label: str
    start: int
    end: int
    covered: int


class Run(NamedTuple):
    """Words start to end (exclusive) of a text that stand in a template, and where they end there, ascending."""

    start: int
    end: int
    places: list[int]
    sure: bool


class LicenceScanner:
    """A generalised suffix automaton of phrases, notices and whole licence texts."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                 whole: dict[str, str] | None = None) -> None:
        texts = [*phrases.items(), *templates.items(), *(licence_texts() if whole is None else whole).items()]
        self.n_short = len(phrases) + len(templates)
        self.labels = [label for _, label in texts]
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, list[int]]] = [{}]  # of each state's words: templates, and where they end in them
        self.phrase_at: dict[tuple[int, ...], str] = {}
        sequences = []
        for text, _ in texts:
            sequences.append([self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.encode().translate(WORD_BYTES).split()])
        for k, words in enumerate(sequences):
            last = 0
            for word in words:
                last = self._extend(last, word)
            if k < len(phrases):
                self.phrase_at[tuple(words)] = self.labels[k]
        for k, words in enumerate(sequences):
            state = 0
            for at, word in enumerate(words):
                state = up = self.next[state][word]
                while self.length[up] >= RUN_WORDS:
                    self.places[up].setdefault(k, []).append(at)
                    up = self.link[up]
        size = len(self.numbers) + 1
        self.pairs = np.zeros((size, size), bool)
        for words in sequences:
            self.pairs[words[:-1], words[1:]] = True
        self.phrase_lengths = sorted({len(p) for p in self.phrase_at})

    def _new(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        copy = self._new(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the template that ends in state `last`; returns its new end."""
        if (q := self.next[last].get(word)) is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, word, q)
        new, p = self._new(self.length[last] + 1, {}, 0), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return new

    def statistics(self, words: list[int]) -> list[tuple[int, int]]:
        """For each word, the state and length of the longest template run that ends there."""
        state = length = 0
        found = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            found.append((state, length))
        return found

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, str]], list[Span]]:
        """Number of words, places (start, end, label) of the phrases, and covered spans."""
        words = text.encode().translate(WORD_BYTES).split()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        # A run of two or more words has only neighbours that some template has.
        near = np.flatnonzero(self.pairs[numbers[:-1], numbers[1:]])
        places: list[tuple[int, int, str]] = []
        runs: dict[int, list[Run]] = {}
        if len(near):
            for part in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
                self._stream(int(part[0]), numbers[part[0]:part[-1] + 2].tolist(), places, runs)
        return len(words), sorted(places), outermost({k: chain(self.labels[k], v) for k, v in runs.items()})

    def _stream(self, offset: int, words: list[int], places: list, runs: dict[int, list[Run]]) -> None:
        found = self.statistics(words)
        for at, (state, length) in enumerate(found):
            for n in self.phrase_lengths:
                if n <= length and (label := self.phrase_at.get(tuple(words[at + 1 - n:at + 1]))):
                    places.append((offset + at + 1 - n, offset + at + 1, label))
            ends = at + 1 == len(found) or found[at + 1][1] != length + 1
            if ends and length >= RUN_WORDS:
                for k, ends_at in self.places[state].items():
                    sure = k < self.n_short or length >= SPAN_WORDS
                    runs.setdefault(k, []).append(Run(offset + at + 1 - length, offset + at + 1, ends_at, sure))


def chain(label: str, runs: list[Run]) -> list[Span]:
    """Join runs of one template that overlap or nearly touch and go on in it; keep the joined spans with enough covered words and a sure run.

    Of several places in the template a run takes the first one after the run
    before it, which leaves most room for those that follow.
    """
    spans: list[Span] = []
    sure_spans: list[bool] = []
    reached = -1
    for start, end, places, sure in sorted(runs):
        following = bisect_right(places, reached)
        if spans and start - spans[-1].end <= GAP_WORDS and following < len(places):
            last = spans[-1]
            spans[-1] = Span(label, last.start, max(last.end, end), last.covered + max(0, end - max(start, last.end)))
            sure_spans[-1] |= sure
            reached = places[following]
        else:
            spans.append(Span(label, start, end, end - start))
            sure_spans.append(sure)
            reached = places[0]
    return [s for s, sure in zip(spans, sure_spans) if sure and s.covered >= SPAN_WORDS]


def outermost(spans: dict[int, list[Span]]) -> list[Span]:
    """The spans of all templates by start and label, without those inside a span that covers more words.

    Licences share passages, as do versions of one licence; the template with
    most of the wording around them is meant.
    """
    kept: list[Span] = []
    last: dict[int, Span] = {}  # of each template
    for span, k in sorted(((s, k) for k, own in spans.items() for s in own), key=lambda x: (x[0].start, -x[0].end, -x[0].covered, x[1])):
        if not any(span.end <= o.end and (o.covered > span.covered or o.covered == span.covered and o.label == span.label) for o in last.values()):
            kept.append(span)
        last[k] = span
    return sorted(kept, key=lambda s: (s.start, s.label))


def covered_words(spans: list[Span]) -> int:
    """Covered words of spans in order of start; where spans overlap, words count once."""
    total = reach = 0
    for span in spans:
        total += max(0, min(span.covered, span.end - max(span.start, reach)))
        reach = max(reach, span.end)
    return total


def licence_texts() -> dict[str, str]:
    """Whole licence texts and their labels."""
    folder = files("boardwatch.llm") / "licence_texts"
    return {(folder / f"{name}.txt").read_text(encoding="utf-8"): label for name, label in LICENCE_TEXTS.items()}


@lru_cache(maxsize=1)
def scanner() -> LicenceScanner:
    """The scanner of the built-in phrases, notices and licence texts, made once in each worker."""
    return LicenceScanner()


def scan_licences(docs: DataFrame) -> DataFrame:
    """Find licence names and licence wording in every whole text.

    Returns one row per document: n_words; n_base, first_word, last_word (how
    often a licence is named, and the first and last place, in words from 0);
    base_labels (licences named) and labels (also those whose wording is
    covered), sorted and comma-joined; spans (label:start:end of covered
    wording); score, the share of words in covered spans or names. A null or
    empty text has no words, no labels and score 0. Repeated rows are scanned
    each for itself; other columns play no part.
    """
    def make():
        def found(ids: list[int], texts: list[str]) -> dict[str, list]:
            rows = []
            for text in texts:
                n_words, places, spans = scanner().scan(text)
                base = {label for _, _, label in places}
                covered = covered_words(spans) or sum(end - start for start, end, _ in places)
                rows.append((n_words, len(places), places[0][0] if places else None, places[-1][0] if places else None,
                             ",".join(sorted(base)), ",".join(sorted(base | {s.label for s in spans})),
                             ",".join(f"{s.label}:{s.start}:{s.end}" for s in spans),
                             min(1.0, covered / n_words) if n_words else 0.0))
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "spans", "score"]
            return {"doc_id": ids} | dict(zip(names, map(list, zip(*rows)) if rows else [[]] * len(names)))
        return found

    return map_texts(docs, make, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                 "base_labels string, labels string, spans string, score double")
