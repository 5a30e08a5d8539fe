"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shopgrid.llm import manifest as M
from tests.llm.corpora import ODD, frame


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The last digest, and for each node the others of its runs of three, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, a in zip(paths, at):
            first = a // 3 * 3
            path.append((nodes[first:a], nodes[a + 1 : first + 3]))
        nodes, at = [h(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)], [a // 3 for a in at]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    sources = ["big"] * 40 + ["one"] + [None] * 3 + ["é"] * 4
    docs = frame(spark, [(7 * k % 48, ODD[k % len(ODD)], None if k % 5 == 0 else "en", s) for k, s in enumerate(sources)])
    leaves = docs.select("doc_id", "source", M.row_digest("doc_id", "text").alias("leaf"), F.lit(1).alias("hash"), F.lit(2).alias("proof"))
    got = M.build_manifest(leaves, "leaf", "source", "doc_id").withColumn("folded", M.fold("leaf", "proof")).collect()

    groups: dict = {}
    for row in sorted(leaves.collect(), key=lambda r: r.doc_id):
        groups.setdefault(row.source, []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([r.leaf for r in groups[s]]) for s in order}
    root, upper = tree([built[s][0] for s in order])
    expected = {
        row.doc_id: (built[s][0], [("".join(a), "".join(b)) for a, b in path + above])
        for s, above in zip(order, upper)
        for row, path in zip(groups[s], built[s][1])
    }
    assert {r.root for r in got} == {r.folded for r in got} == {root}
    assert {r.doc_id: (r.subroot, [tuple(run) for run in r.proof]) for r in got} == expected
    assert {r.hash for r in got} == {1}


def test_a_changed_row_leads_elsewhere(spark):
    leaves = frame(spark, ["a", "b\n", None, ""]).select("doc_id", "source", M.row_digest("text").alias("leaf"))
    manifest = M.build_manifest(leaves, "leaf", "source", "doc_id")
    changed = manifest.select((M.fold(F.when(F.col("doc_id") == 1, M.row_digest(F.lit("b"))).otherwise(F.col("leaf")), F.col("proof")) == F.col("root")).alias("same"), "doc_id")
    assert {r.doc_id: r.same for r in changed.collect()} == {0: True, 1: False, 2: True, 3: True}


def test_repeats_missing_ids_and_no_rows(spark):
    docs = frame(spark, [(None, "a", None, None), (None, "a", None, None), (None, None, None, None), (1, "b", "en", "s")])
    leaves = docs.select("doc_id", "source", M.row_digest("text").alias("leaf"))
    got = M.build_manifest(leaves, "leaf", "source", "doc_id").withColumn("folded", M.fold("leaf", "proof")).collect()
    assert len(got) == 4 and {r.folded for r in got} == {got[0].root}
    assert M.build_manifest(leaves.limit(0), "leaf", "source", "doc_id").collect() == []
    single = M.build_manifest(leaves.where("doc_id = 1"), "leaf", "source", "doc_id").first()
    assert single.leaf == single.subroot == single.root and single.proof == []


def test_row_digest_tells_missing_from_text(spark):
    row = spark.range(1).select(M.row_digest(F.lit(12), F.lit(None), F.lit("é\n")).alias("d")).first()
    assert row.d == h("2:12", "-", "3:é\n")
