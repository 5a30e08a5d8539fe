"""Fixed phrases against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shopgrid.llm import collocations as C
from tests.llm.corpora import ODD, frame


def phrases(rows, min_count, top):
    """Expected rows from (lang, text) pairs."""
    found, n = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            found.setdefault(lang, Counter()).update(
                tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1)
            )
    out = set()
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {
            q[i : i + k]
            for q, a in frequent.items()
            for k in range(2, len(q))
            for i in range(len(q) - k + 1)
            if 100 * a >= 80 * f[q[i : i + k]]
        }
        best = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return out


def corpus():
    """Made-up texts with few words, so that phrases repeat, across marks and in very long pieces."""
    rng = random.Random(5)
    texts = [(None, text, rng.choice(["en", None]), "a") for text in ODD]
    for k in range(60):
        words = rng.choices(["a", "B", "é", "the", "big", "x\x1cy", "cat"], [5, 3, 1, 9, 2, 1, 2], k=rng.choice([3, 30, 300]))
        text = "".join(w + rng.choices([" ", "  ", ", ", ".\n", "\t"], [30, 2, 1, 1, 1])[0] for w in words)
        texts += [(k, text, rng.choice(["en", "de", None, "und"]), "a")] * rng.choice([1, 1, 3])
    return texts


@pytest.mark.parametrize("min_count,top", [(3, 50), (30, 2000)])
def test_phrases_equal_plain_counting(spark, min_count, top):
    rows = corpus()
    docs = frame(spark, rows).withColumnsRenamed({"extra": "chunk", "source": "phrase"})
    got = [tuple(r) for r in C.mine_phrases(docs, min_count=min_count, top=top).collect()]
    assert len(got) == len(set(got)) > 20
    assert set(got) == phrases([(lang, text) for _, text, lang, _ in rows], min_count, top)


def test_more_frequent_pairs_than_bits_lose_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(C, "FILTER_BITS", C.BLOCK_BITS)
    monkeypatch.setattr(C, "BUFFER_WORDS", 100)
    rows = [(k, f"w{k} w{k + 1} " * 3, "en", "a") for k in range(3000)]
    got = {tuple(r) for r in C.mine_phrases(frame(spark, rows), min_count=2, top=100).collect()}
    assert got == phrases([(lang, text) for _, text, lang, _ in rows], 2, 100)


def test_a_task_holds_few_chunks_at_a_time(monkeypatch):
    monkeypatch.setattr(C, "BUFFER_CHUNKS", 50)
    texts = [f"a{k}, b{k % 7}, c" for k in range(400)]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    out = list(C.count_chunks(iter([batch, batch])))
    assert max(map(len, out)) < 50 + 3
    counts = Counter()
    for row in pa.Table.from_batches(out).to_pylist():
        counts[row["lang"], row["chunk"].encode(), row["starts"]] += row["n"]
    assert counts == Counter(("en", *chunk) for text in texts * 2 for chunk in C.parse(text))


def test_no_rows_and_no_phrases(spark):
    assert C.mine_phrases(frame(spark, [])).collect() == []
    assert C.mine_phrases(frame(spark, [None, "", "one two"])).collect() == []


def test_counts_beyond_64_bits_in_products(spark):
    huge = 9 * 10**15
    rows = [("en", "a b", 2, huge), ("en", "a", 1, huge), ("en", "b", 1, 2 * huge)]
    got = C.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, words int, a long")).first()
    assert (got.l, got.r, got.score) == (huge, 2 * huge, 666_666)
