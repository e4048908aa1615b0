"""SentencePiece encoding with a prefix table, and decoding.

For byte-pair models every prefix of a text has one encoding, and so one last
token. A token ends a prefix exactly if the automaton of all pieces finds it
there and it is compatible with the last token of the prefix before it: merged
alone, the two stay apart. The table of last tokens is filled from left to
right, and the ids are read off it from the end.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from boardwatch.llm.texts import map_texts

#: Encoded words kept by one Python worker (about 150 bytes each); rarer words are encoded again.
WORDS_KEPT = 400_000
SPACE = "▁"


class PieceEncoder:
    """Encodes and decodes texts with a SentencePiece BPE model that has byte fallback."""

    def __init__(self, model_file: str) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        in_bytes = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        if len(in_bytes) != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        self.byte_ids = [in_bytes[f"<0x{b:02X}>"] for b in range(256)]
        self.ids = {model.id_to_piece(i): i for i in ids
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        characters = {c for piece in self.ids for c in piece}
        for piece in self.ids.keys() | characters:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # No piece holds a space after another character, so tokens never cross these borders.
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{model_file} has pieces that go on after a space")
        end = SPACE + "".join(c for c in "\n\t" if c not in characters)
        self.words = re.compile(f"{SPACE}+[^{end}]*|[^{end}]+|[{end}]")
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored adjacent pair, the leftmost of equals, until none is a piece."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when they meet."""
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) >= WORDS_KEPT:
                self.apart.clear()
            found = self.apart[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit integers."""
        last: list[str | None] = [None] * (len(word) + 1)
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                # A character that no piece has stands alone.
                before = (last[start] or word[start - 1]) if start else ""
                if self.compatible(before, piece):
                    last[end + 1] = piece
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at] or word[at - 1]
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in reversed(piece.encode())])
            at -= len(piece)
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, with begin and end ids, packed like those of a word."""
        known, parts = self.known, []
        for word in self.words.findall(self.model.normalize(text)):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(known) < WORDS_KEPT and len(word) < 64:
                    known[word] = ids
            parts.append(ids)
        ends = np.array([self.model.bos_id(), self.model.eos_id()], "<u4")
        return ends[:1].tobytes() + b"".join(parts) + ends[1:].tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model, kept for the tasks that follow in the same worker."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text: doc_id and ids (binary, little-endian unsigned 32-bit integers).

    Begin and end ids are included. A null or empty text has only these two.
    Repeated rows are encoded each for itself. Columns other than doc_id and
    text play no part.
    """
    def make():
        return lambda ids, texts: {"doc_id": ids, "ids": [encoder(model_file).encode(t) for t in texts]}

    return map_texts(docs, make, "doc_id bigint, ids binary")


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text, decode its ids, and return digests of both.

    n_tokens counts all ids, ids_sha256 is the digest of the packed ids of
    `encode_documents`, decoded_sha256 that of the decoded text in UTF-8.
    Nulls, empty texts and repeated rows are treated as there.
    """
    def make():
        def digests(ids: list[int], texts: list[str]) -> dict[str, list]:
            model, rows = encoder(model_file), []
            for text in texts:
                packed = model.encode(text)
                rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                             hashlib.sha256(model.decode(packed).encode()).hexdigest()))
            counts, of_ids, decoded = map(list, zip(*rows)) if rows else ([], [], [])
            return {"doc_id": ids, "n_tokens": counts, "ids_sha256": of_ids, "decoded_sha256": decoded}
        return digests

    return map_texts(docs, make, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
