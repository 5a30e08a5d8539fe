"""Operators that compare documents: brute force, conservation of totals, held-out accuracy."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopgrid.llm import fingerprints, mixing, shingle_join, toxicity
from tests.llm.corpora import ODD, frame, prose


def shingle_set(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text, changes, seed):
    rng = random.Random(seed)
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def linked(texts):
    """Shingle sets and the smallest position in each text's component, from comparing all pairs."""
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and 100 * common >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return sets, label


def test_components_match_brute_force(spark):
    core = prose(120, 1)
    passage = prose(60, 2)
    texts = [*ODD, *[core] * 4, core.upper(), "Short one", "short ONE", None, ""]
    texts += [edited(core, k % 9, k) for k in range(60)]
    texts += [f"{prose(20 + 3 * k, 100 + k)} {passage}" for k in range(20)]
    sets, label = linked(texts)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(frame(spark, texts)).collect()}
    assert out == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    kept = {r.doc_id for r in shingle_join.keep_one(frame(spark, texts)).collect()}
    assert kept == set(label)


def test_long_texts_link_like_brute_force(spark):
    """Made-up texts around the sizes at which sketches double, cut or extended to either side of the limit."""
    rng = random.Random(5)
    texts = []
    for size in (1000, 1030, 2040, 2100, 4100):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        added = [f"x{k}" for k in range(size * 2 // 5)]
        variants = [words, words[: size * 4 // 5], words[: size * 29 // 50], words + added[: size // 4], words + added[::-1]]
        texts += [" ".join(variant) for variant in variants]
    sets, label = linked(texts)
    out = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(frame(spark, texts)).collect()}
    assert out == dict(enumerate(label))
    assert len(set(label)) == 15


def test_components_of_an_empty_table(spark):
    assert shingle_join.near_duplicates(frame(spark, [])).collect() == []


def test_long_chains_are_one_component(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    out = shingle_join.components(edges).collect()
    assert len(out) == 200 and {r.component for r in out} == {0}


def test_fingerprints_agree_for_equal_and_stay_close_for_edited_texts(spark):
    text = prose(400, 3)
    changed = " ".join(w[::-1] if i % 20 == 0 else w for i, w in enumerate(text.split()))
    docs = frame(spark, [text, text, changed, prose(400, 4), *ODD])
    bits = {r.doc_id: r.bits for r in fingerprints.fingerprint_bits(docs, ["doc_id"]).collect()}
    same = lambda a, b: 64 - ((bits[a] ^ bits[b]) & (2**64 - 1)).bit_count()
    assert same(0, 1) == 64 and same(0, 2) >= 52 and same(0, 3) <= 48
    assert bits[4] == bits[5] == bits[6] == 0


def test_radius_search_finds_every_near_fingerprint(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(6) for v in values[:20]]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "bits long")
    found = {r.bits: r.n_near for r in fingerprints.count_near(rows, rows, radius=3).collect()}
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    assert found == {a: sum(near(a, b) for b in signed) for a in signed}


def test_radius_search_covers_edited_copies_by_default(spark):
    rng = random.Random(8)
    first = rng.getrandbits(63)
    copies = [first ^ sum(1 << b for b in rng.sample(range(63), k)) for k in range(14)]
    rows = spark.createDataFrame([(v,) for v in copies], "bits long")
    assert fingerprints.count_near(rows.limit(1), rows).first().n_near == 10


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng.randint(0, 80), i), "en", rng.choice("abcd")) for i in range(600)]
    rows += [(1000, prose(3, 1), "en", "tiny"), (1001, None, "en", None), (1002, "x y", "en", None), rows[0]]
    docs = frame(spark, rows)
    out = mixing.mix(docs).withColumn("taken", F.col("size") * F.col("copies"))
    totals = out.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in totals) == pytest.approx(sum(r["size"] for r in totals))
    for r in totals:
        assert r.target <= 3 * r["size"] + 1e-6
        assert abs(r.taken - r.target) <= 10
    assert out.agg(F.max("copies")).first()[0] <= 3 and out.count() == len(rows)
    assert sorted(out.collect()) == sorted(mixing.mix(docs.repartition(7)).withColumn("taken", F.col("size") * F.col("copies")).collect())
    assert mixing.take(docs).count() == out.agg(F.sum("copies")).first()[0]


def test_toxicity_on_texts_outside_training(spark):
    def text(i):  # invented words with a made-up insult in every third text
        words = prose(50, i).split()
        return " ".join([*words[:20], *(["you", f"grumblort{i % 7}"] if i % 3 == 0 else []), *words[20:]])

    rows = spark.createDataFrame([(i, text(i), int(i % 3 == 0)) for i in range(400)], "key long, text string, toxic int")
    model = toxicity.train(rows.where("key < 300"))
    scored = model.score(rows.where("key >= 300")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 95
    odd = model.score(frame(spark, ODD)).collect()
    assert all(0 <= r.score <= 1 for r in odd) and len(odd) == len(ODD)


def test_toxicity_without_labels_uses_the_fixed_words(spark):
    none = spark.createDataFrame([], "key long, text string, toxic int")
    scored = toxicity.train(none).score(frame(spark, ["you idiot", "good day"])).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in scored] == [True, False]


def test_filtering_stages_keep_the_columns(spark):
    docs = frame(spark, [prose(30, 1), prose(30, 1), prose(30, 2), None])
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra"], name
    assert docs.count() > 0


def test_counting_shingles_keeps_few_texts_in_memory():
    texts = [" ".join(f"w{n}x{k}" for k in range(300)) for n in range(6000)]  # made up for the test
    batch = pa.record_batch({"text": pa.array([*texts, None])})
    tracemalloc.start()
    (counted,) = shingle_join.count_cells(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shingle_join._unpacked(counted["cells"][0].as_py(), "i4").sum() == 6000 * 296
    assert peak < 60 << 20  # the cells take 16 MB, and the packed copy as much again
