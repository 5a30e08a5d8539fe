"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from shopgrid.llm import token_counts as T
from tests.llm.corpora import ODD, frame, prose

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    *ODD,
    "don't stop'street '  's 'really we'll 'rex it'LL",
    "<|endoftext|>x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>",
    "H̱ J̌ Å İstanbul ΌΣΑΣ ٣٤٥ ½ ²",
    "\x00\x01 \x7f",
    "ab" * 5000,
    "漢" * 3000,
    prose(500, 1),
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("chunk_chars", [1, 7, T.CHUNK_CHARS])
def test_counts_equal_the_library_however_texts_are_cut(spark, library, chunk_chars):
    got = T.count_tokens(frame(spark, TEXTS), VOCABULARY, chunk_chars=chunk_chars).collect()
    assert {r.doc_id: r.n_tokens for r in got} == dict(enumerate(library(TEXTS)))
    assert {r.doc_id: r.n_bytes for r in got} == {k: len((t or "").encode()) for k, t in enumerate(TEXTS)}


def test_words_of_few_letters_equal_the_library(library):
    rng = random.Random(3)
    words = ["".join(rng.choices("aehilnorst", k=rng.randint(1, 25))) for _ in range(20_000)]
    words += [w * k for w in ("a", "lo", "ing", "mm") for k in range(1, 20)]
    counts = T.WordCounts(VOCABULARY)
    assert [counts[w.encode()] for w in words] == library(words)


def test_forgotten_states_and_words_are_made_again(monkeypatch, library):
    monkeypatch.setattr(T, "MAX_STATES", 50)
    monkeypatch.setattr(T, "MAX_WORDS", 10)
    words = prose(300, 2).split()
    counts = T.WordCounts(VOCABULARY)
    assert [counts[w.encode()] for w in words] == library(words)


def test_repeated_and_missing_ids_keep_their_rows(spark):
    docs = frame(spark, [(None, "x y", "en", "a")] * 3 + [(1, "x", "en", "a"), (1, "x y z", "en", "a")])
    assert sorted(r.n_tokens for r in T.count_tokens(docs, VOCABULARY, chunk_chars=2).collect()) == [1, 2, 2, 2, 3]
    assert T.count_tokens(docs.limit(0), VOCABULARY).collect() == []
    clashing = docs.withColumnsRenamed({"extra": "n_tokens", "lang": "doc", "source": "place"})
    assert T.count_tokens(clashing, VOCABULARY).columns == ["doc_id", "n_bytes", "n_tokens"]
