"""Encoding and counting, against the libraries themselves."""

from __future__ import annotations

import hashlib
import random
import struct

import sentencepiece
from tokenizers import Tokenizer

from boardwatch.llm.piece_encoding import encode_and_decode, encode_documents, encoder
from boardwatch.llm.queries import tokenizer_path
from boardwatch.llm.token_counts import count_tokens, counter

BITS = list("aeiothns .,\n  \t▁²'\"0123ABéßİΣ") + ["the", "ing", "'ll", "    ", "́", "漢", "😀", "<s>", "<0x0A>", "<|endoftext|>", "\x00", "\x85", "½"]


def mixed(n: int) -> list[str]:
    pick = random.Random(7)
    return ["".join(pick.choices(BITS, k=pick.randint(0, 40))) for _ in range(n)]


def test_pieces_equal_the_library():
    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in mixed(3000):
        ids = encoder(path).encode(text)
        expected = [1, *library.encode(text), 2]
        assert ids == struct.pack(f"<{len(expected)}I", *expected), text
        assert encoder(path).decode(ids) == library.decode(expected)


def test_documents_are_encoded_whole(docs, texts):
    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    packed = {r["doc_id"]: bytes(r["ids"]) for r in encode_documents(docs, path).collect()}
    rows = encode_and_decode(docs, path).collect()
    assert len(rows) == len(texts) == len(packed)
    for row in rows:
        ids = [1, *library.encode(texts[row["doc_id"]] or ""), 2]
        data = struct.pack(f"<{len(ids)}I", *ids)
        assert packed[row["doc_id"]] == data
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(data).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert encode_and_decode(docs.limit(0), path).count() == 0


def test_counts_equal_the_library(docs, texts):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for text in mixed(3000):
        assert counter(path).count(text) == len(library.encode(text, add_special_tokens=False).ids), text
    rows = count_tokens(docs, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 2048)
