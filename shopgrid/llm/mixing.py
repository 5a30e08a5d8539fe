"""Mix document sources to target weights by balanced sampling (the cube method).

A source whose target exceeds its size is repeated as a whole, and the fractional rest is sampled.
Every document of a source starts with that fraction as its inclusion probability. The flight
phase changes probabilities three documents at a time, along the direction that leaves the number
of documents and the number of tokens unchanged, until one of them reaches 0 or 1. Each group ends
with two undecided documents. Those meet in fewer groups, and the last ones, among them the longest,
are decided together so that both totals land nearest their targets.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.text import count_words, documents, stored, whole_text

MAX_REPEATS = 3
GROUP_ROWS = 4096
LANDING = 12  # documents decided together at the end, beside the flight's two
DECIDED = 1e-9


def targets(sources: DataFrame, weight: str = "weight", size: str = "size", cap: float = MAX_REPEATS) -> DataFrame:
    """``sources`` with a ``target`` size each: the total size shared by weight.

    No target exceeds ``cap`` times its source's size; the excess goes to the others by weight,
    until none is above. Targets are ``least(cap * size, level * weight)`` for the one level at
    which they add up, found by capping sources until the level stays.
    """
    most = cap * F.col(size)
    total = sources.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    level = 0.0
    while True:
        above = most <= level * F.col(weight)
        fixed, share = sources.agg(
            F.coalesce(F.sum(F.when(above, most)), F.lit(0.0)), F.sum(F.when(~above, F.col(weight)))
        ).first()
        if not share:
            break
        higher = float(total - fixed) / float(share)
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(most, F.lit(level) * F.col(weight)).cast("double"))


def _direction(sizes: list[float]) -> list[float]:
    """A change of three probabilities that keeps their sum and the expected size."""
    a, b, c = sizes
    change = [b - c, c - a, a - b]
    return change if any(change) else [1.0, -1.0, 0.0]


def balance(sizes: list[float], chances: list[float], seed: str, last: bool) -> list[float]:
    """Decide all but two documents of a group at most, and with ``last`` those as well.

    ``sizes`` ascend, so the landing chooses among the longest documents.
    """
    rng = random.Random(seed)
    p = list(chances)
    undecided = [i for i, x in enumerate(p) if DECIDED < x < 1 - DECIDED]
    held: list[int] = []
    if last:  # half of them the longest, half of all sizes, to fill any gap
        longest, others = undecided[-LANDING // 2 :], undecided[: -LANDING // 2]
        held = longest + others[:: len(others) // (LANDING // 2) + 1]
    waiting = iter([i for i in undecided if i not in held])
    active = list(itertools.islice(waiting, 3))
    while len(active) == 3:
        change = _direction([sizes[i] for i in active])
        up = min((1 - p[i]) / v if v > 0 else p[i] / -v for i, v in zip(active, change) if v)
        down = min(p[i] / v if v > 0 else (1 - p[i]) / -v for i, v in zip(active, change) if v)
        step = up if rng.random() * (up + down) < down else -down
        for i, v in zip(active, change):
            p[i] += step * v
            if not DECIDED < p[i] < 1 - DECIDED:
                p[i] = float(p[i] > 0.5)
        active = [i for i in active if 0 < p[i] < 1]
        active += itertools.islice(waiting, 3 - len(active))
    if last and active + held:
        active += held
        chance, size = np.array([p[i] for i in active]), np.array([sizes[i] for i in active], float)
        choices = (np.arange(1 << len(active))[:, None] >> np.arange(len(active))) & 1
        off = np.abs((choices - chance) @ size) / max(size.sum(), 1) + np.abs((choices - chance).sum(1)) / len(active) / 100
        for i, taken in zip(active, choices[off.argmin()]):
            p[i] = float(taken)
    return p


def _decide_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["size", "key"]).reset_index(drop=True)
    seed = f"{len(group)} {group['key'][0]}"
    last = bool(group["groups"][0] == 1)
    group["chance"] = balance(group["size"].tolist(), group["chance"].tolist(), seed, last)
    return group.drop(columns=["groups", "group"])


def sample(units: DataFrame) -> DataFrame:
    """``copies`` of each unit, given (key, source, size, rate); rates are constant in a source.

    Groups hold about ``GROUP_ROWS`` units however large their source is. Order and random numbers
    follow from the keys, so reruns agree.
    """
    whole = F.floor("rate").cast("int")
    rows = units.select("key", "source", "size", whole.alias("whole"), (F.col("rate") - whole).alias("chance"))
    schema = "key long, source string, size long, whole int, chance double"
    decided: list[DataFrame] = []
    level = 0
    while True:
        open_rows = (F.col("chance") > DECIDED) & (F.col("chance") < 1 - DECIDED)
        decided.append(rows.where(~open_rows))
        undecided = rows.where(open_rows)
        counts = undecided.groupBy("source").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
        most = counts.agg(F.max("groups")).first()[0]
        if not most:
            break

        counts = counts.withColumnRenamed("source", "_source")
        grouped = (
            undecided.join(F.broadcast(counts) if most == 1 else counts, F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source")
            .withColumn("group", F.pmod(F.xxhash64("key", F.lit(level)), F.col("groups")))
        )
        rows = stored(grouped.groupBy("source", "group").applyInPandas(_decide_group, schema), "balanced-sample")
        level += 1
    result = decided[0]
    for part in decided[1:]:
        result = result.unionByName(part)
    return result.select("key", (F.col("whole") + F.round("chance").cast("int")).alias("copies"))


def unit_key(doc_id: str = "doc_id", text: str = "text", source: str = "source") -> Column:
    return F.xxhash64(F.col(doc_id), F.col(source), F.col(text))


def cycling_weights(sizes: DataFrame, source: str = "source") -> DataFrame:
    """Sources in ascending order, a missing one last, with weights 1, 2, 3, 1, 2, 3, ..."""
    # One row per source; a corpus has far fewer sources than documents.
    place = F.expr(f"row_number() over (order by `{source}` asc nulls last)")
    return sizes.withColumn("weight", (place - 1) % 3 + 1)


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns (key, doc_id, source, size, source_size, target, copies), one row per row of ``docs``.
    Size counts words. Rows equal in id, source and text are one unit and taken equally often; a
    missing source is a source of its own; documents without words are taken at their source's rate.
    """
    rows = docs.select(
        unit_key(doc_id, text, source).alias("key"),
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        count_words(whole_text(text)).alias("size"),
    )
    rows = stored(rows, "document-sizes")
    sources = stored(
        targets(cycling_weights(rows.groupBy("source").agg(F.sum("size").alias("size")))), "source-targets"
    ).select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target")
    sized = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    units = sized.groupBy("key", "source").agg(F.sum("size").alias("size"), F.first(rate).alias("rate"))
    return sized.join(sample(units), "key")


def take(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    copies = mix(docs, doc_id, text, source).select("key", "copies").distinct().where(F.col("copies") > 0)
    # The documents' own columns travel in one, so their names can't clash with these.
    taken = docs.select(unit_key(doc_id, text, source).alias("key"), F.struct("*").alias("row")).join(copies, "key")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    return mix(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
