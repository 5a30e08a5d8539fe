"""Documents linked by the Jaccard similarity of their word shingles, and their components.

A document is the set of its distinct five-word shingles. Shingles are ordered rare first by corpus
counts; two sets that overlap enough must share one among their rarest (the prefix), so an
equi-join on prefix shingles finds every link. Candidates pass filters on length and on a parity
sketch, which bounds the difference of two sets from below and grows with long sets, and each
remaining pair is verified once on the full sets.

Large groups of copies never expand into all pairs. Equal sets are one node. Each shared shingle
has a hub, the node where it stands nearest the front (the text with the fewest oddities of its
own); nodes are first compared with their hubs, and afterwards only pairs from different
components that share a hub are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.text import WORD, documents, slices, stored

SHINGLE_WORDS = 5
# Sets link when 100 * intersection >= 75 * union, which is 7 * intersection >= 3 * (both sizes).
COUNT_CELLS = 1 << 22  # cells of the table of corpus counts; cells are shared by hash
PARITY_WORDS = 16  # 64-bit words of the parity sketch that every set has
BLOOM_BITS = 1 << 25
SHORT_TOKEN = (1 << 48) - 1  # the bits of a shingle that are enough to find most that occur once
BROADCAST_NODES = 4_000_000  # at 16 bytes each

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of the text's shingles, ascending; one for a text shorter than a shingle."""
    return np.unique(all_shingles(text))


def all_shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's shingles in order."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes, lower() changes A to Z alone
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * FACTOR + hashes[k : len(words) - width + 1 + k]
    return _mixed(total)


def parity(found: np.ndarray, words: int) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``64 * words`` bits, a power of two."""
    bits = np.bincount((found >> np.uint64(40)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def long_parity(found: np.ndarray) -> np.ndarray | None:
    """A sketch of one bit or more a shingle for sets that would fill the common one."""
    words = 1 << max(len(found) - 1, 0).bit_length() >> 6
    return parity(found, words) if words > PARITY_WORDS else None


def _packed(array: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(array.tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _summed(rows: DataFrame, size: int, kind: str, merge) -> np.ndarray:
    """Merge one packed array per partition in a tree of tasks; a few merged arrays reach the driver."""

    def merged(a: bytes, b: bytes) -> bytes:
        return _packed(merge(_unpacked(a, kind), _unpacked(b, kind))) if a and b else a or b

    total = rows.rdd.map(lambda row: bytes(row[0])).treeAggregate(b"", merged, merged, depth=4)
    return _unpacked(total, kind) if total else np.zeros(size, kind)


def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One packed array of how often the texts' shingles fall on each cell; texts are read a few at a time."""
    cells = np.zeros(COUNT_CELLS, np.int32)
    for (texts,) in chain.from_iterable(slices(batch.columns) for batch in batches):
        for found in map(all_shingles, texts):
            np.add.at(cells, (found % np.uint64(COUNT_CELLS)).astype(np.int64), 1)
    yield pa.record_batch({"cells": pa.array([_packed(cells)], pa.binary())})


def shingle_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often the shingles of each cell occur in the whole corpus."""
    return _summed(docs.select(text).mapInArrow(count_cells, "cells binary"), COUNT_CELLS, "i4", np.add)


def shingle_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text_key, node, n, prefix, parity, long_parity) per row; equal sets have equal ``node``."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text))

    described = "doc_id long, text_key long, node long, n long, prefix array<long>, parity array<long>, long_parity array<long>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        kinds = {"node": pa.int64(), "n": pa.int64(), "prefix": longs, "parity": longs, "long_parity": longs}
        for ids, keys, texts in chain.from_iterable(slices(batch.columns) for batch in batches):
            rows = []
            for value in texts:
                found = shingles(value)
                n = len(found)
                node = int(_mixed(np.array([found.sum(dtype=np.uint64) + np.uint64(n)], np.uint64)).astype(np.int64)[0])
                rarest = np.lexsort((found, counts.value[(found % np.uint64(COUNT_CELLS)).astype(np.int64)]))
                prefix = found[rarest[: n - -(-3 * n // 4) + 1]].view(np.int64)
                rows.append((node, n, prefix, parity(found, PARITY_WORDS), long_parity(found)))
            columns = {name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), zip(*rows))}
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "text_key": pa.array(keys, pa.int64())} | columns)

    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    return stored(keyed.mapInArrow(describe, described), "shingle-sets")


def _bloom_cells(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    t = tokens.view(np.uint64) & np.uint64(SHORT_TOKEN)
    return (t % np.uint64(BLOOM_BITS)).astype(np.int64), (_mixed(t) % np.uint64(BLOOM_BITS)).astype(np.int64)


def hubs(sets: DataFrame) -> DataFrame:
    """Distinct (hub, node) of nodes that share a prefix shingle with another node."""
    # Most prefix shingles occur once. They are found by short keys alone, which shuffle little, and a
    # Bloom filter of the others drops them. Chance hits only add rows that the exact keys drop below.
    short = F.col("token").bitwiseAND(F.lit(SHORT_TOKEN)).alias("token")
    tokens = sets.select(F.explode("prefix").alias("token")).select(short)
    repeated = tokens.groupBy("token").count().where(F.col("count") > 1).select("token")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BLOOM_BITS, bool)
        for batch in batches:
            for cells in _bloom_cells(batch["token"].to_numpy()):
                seen[cells] = True
        yield pd.DataFrame({"seen": [_packed(np.packbits(seen))]})

    packed = _summed(repeated.mapInPandas(mark, "seen binary"), BLOOM_BITS // 8, "u1", np.bitwise_or)
    bloom = sets.sparkSession.sparkContext.broadcast(packed)

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["prefix"].map(len).to_numpy()
            if not sizes.sum():
                continue
            token = np.concatenate(batch["prefix"].to_numpy())
            place = np.concatenate([np.arange(size) for size in sizes])
            keep = np.ones(len(token), bool)
            for cells in _bloom_cells(token):
                keep &= (bloom.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
            yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), sizes)[keep], "token": token[keep], "place": place[keep]})

    members = sets.select("node", "prefix").mapInPandas(possible, "node long, token long, place long")
    # Place, then node, in one number: a hash aggregate holds numbers but not structs. Equal ranks
    # of different nodes only mean that either may be the hub.
    rank = F.shiftleft(F.least("place", F.lit((1 << 24) - 1)), 39) + F.col("node").bitwiseAND(F.lit((1 << 39) - 1))
    shared = stored(
        members.groupBy("token")
        .agg(F.min_by("node", rank).alias("hub"), F.min("node").alias("low"), F.max("node").alias("high"))
        .where(F.col("low") < F.col("high"))
        .select("token", "hub"),
        "shared-shingles",
    )
    return members.select("node", "token").join(shared, "token").select("hub", "node").distinct()


def _long_difference(a: Column, b: Column) -> Column:
    """Differing bits of two long sketches; the larger is folded to the size of the smaller, at most half."""
    size = F.least(F.size(a), F.size(b))

    def folded(words: Column) -> Column:
        halves = F.zip_with(F.slice(words, 1, size), F.slice(words, size + 1, size), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(words) > size, halves).otherwise(words)

    differing = F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def may_link(a: str, b: str) -> Column:
    """Length and parity filters for two nodes given as structs (n, p0, p1, ..., long_parity)."""
    n = F.col(f"{a}.n") + F.col(f"{b}.n")
    odd = reduce(
        lambda x, y: x + y,
        [F.bit_count(F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}"))) for i in range(PARITY_WORDS)],
    )
    lengths = (4 * F.col(f"{a}.n") >= 3 * F.col(f"{b}.n")) & (4 * F.col(f"{b}.n") >= 3 * F.col(f"{a}.n"))
    long_odd = _long_difference(F.col(f"{a}.long_parity"), F.col(f"{b}.long_parity"))
    return lengths & (7 * odd <= n) & (7 * F.coalesce(long_odd, F.lit(0)) <= n)


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The (a, b) pairs whose full shingle sets link."""
    pairs = stored(pairs, "candidate-pairs")
    involved = stored(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "text_key"), "node"),
        "candidate-nodes",
    )
    wanted = F.broadcast(involved) if involved.count() <= BROADCAST_NODES else involved

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, texts in chain.from_iterable(slices(batch.columns) for batch in batches):
            members = [shingles(t).tobytes() for t in texts]
            yield pa.record_batch({"node": pa.array(found, pa.int64()), "members": pa.array(members, pa.binary())})

    # Not stored: both joins below read the grouping's own shuffle.
    sets = (
        docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
        .join(wanted, "text_key")
        .select("node", "text")
        .mapInArrow(full_sets, "node long, members binary")
        .groupBy("node")
        .agg(F.first("members").alias("members"))
    )

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(7 * common >= 3 * (len(x) + len(y)))
            yield batch.loc[keep, ["a", "b"]]

    side = lambda key, name: sets.select(F.col("node").alias(key), F.col("members").alias(name))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInPandas(check, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge (a, b); the component is its smallest node.

    Alternates two steps that point neighbours at the smallest node in reach (large star, small
    star) until nothing changes, which takes a number of rounds logarithmic in the longest path.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")


def _labelled(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text_key, n, label) per row of ``docs``; linked rows have equal labels."""
    sets = shingle_sets(docs, doc_id, text)
    nodes = stored(
        sets.where(F.col("n") > 0)
        .groupBy("node")
        .agg(F.first("n").alias("n"), F.min("text_key").alias("text_key"), F.first("parity").alias("parity"), F.first("long_parity").alias("long_parity"))
        .select("node", "text_key", F.struct("n", *[F.get("parity", F.lit(i)).alias(f"p{i}") for i in range(PARITY_WORDS)], "long_parity").alias("set")),
        "nodes",
    )
    of = lambda key, name: nodes.select(F.col("node").alias(key), F.col("set").alias(name))
    members = stored(hubs(sets), "hub-members")
    to_hubs = (
        members.where(F.col("hub") != F.col("node")).select(F.col("hub").alias("a"), F.col("node").alias("b"))
        .join(of("a", "x"), "a").join(of("b", "y"), "b").where(may_link("x", "y")).select("a", "b")
    )
    links = stored(verified(to_hubs, nodes, docs, text), "links")
    known = components(links)
    placed = stored(
        members.join(known, "node", "left").join(nodes.select("node", "set"), "node")
        .select("hub", "node", F.coalesce("component", "node").alias("component"), "set"),
        "placed-members",
    )
    side = lambda key, name: placed.select("hub", F.col("node").alias(key), F.col("component").alias(f"{name}_component"), F.col("set").alias(name))
    across = (
        side("a", "x").join(side("b", "y"), "hub")
        .where((F.col("x_component") < F.col("y_component")) & may_link("x", "y"))
        .select("a", "b").distinct()
    )
    links = links.unionByName(verified(across, nodes, docs, text))
    labels = components(links).withColumnRenamed("component", "label")
    return stored(
        sets.select("doc_id", "text_key", "n", "node").join(labels, "node", "left")
        .select("doc_id", "text_key", "n", F.coalesce("label", "node").alias("label")),
        "labelled-documents",
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``; the id is the component's smallest.

    Words are lower-cased in A to Z alone. Null, empty and blank texts have no shingles and are
    linked with nothing. Repeated rows are in one component. Rows without an id take part, but
    never name a component.
    """
    placed_docs = _labelled(docs, doc_id, text)
    names = placed_docs.where(F.col("n") > 0).groupBy("label").agg(F.min("doc_id").alias("component_id"))
    linked = placed_docs.where(F.col("n") > 0).join(names, "label")
    alone = placed_docs.where(F.col("n") == 0).withColumn("component_id", F.col("doc_id"))
    result = linked.unionByName(alone)
    return result.select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, an id before none.

    Different texts that share an id are told apart by the text. Of rows that repeat both, one stays.
    Null and blank texts are linked with nothing, so all of them stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    kept = stored(
        _labelled(docs, doc_id, text).where(F.col("n") > 0).groupBy("label").agg(F.min(key).alias("best"))
        .select(F.struct("best.doc_id", "best.text_key").alias("kept")),
        "kept-documents",
    )
    few = kept.count() <= BROADCAST_NODES
    # The documents' own columns travel in one, so their names can't clash with these.
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key")).alias("kept"),
        F.coalesce(F.col(text).rlike(WORD), F.lit(False)).alias("has_words"),
    )
    chosen = rows.where("has_words").join(F.broadcast(kept) if few else kept, "kept", "left_semi").dropDuplicates(["kept"])
    return chosen.select("row.*").unionByName(rows.where("not has_words").select("row.*"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(documents(spark, tables_dir))
