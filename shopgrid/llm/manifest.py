"""A Merkle manifest: one digest for a whole data set, with a proof for every row.

Rows are numbered within their group. On each level, every three neighbouring digests are hashed to
one, until a single digest is left for the group; the groups' digests form one more tree. Whoever
holds a row, its proof and the root can tell whether the row is still the one that was recorded.

Groups are cut into blocks of 3^7 rows. In a block, the digests of a level stand on its rows 0, 3, 6
and so on, of the next level on rows 0, 9, 18: what is hashed together is a fixed distance apart, and
lag and lead fetch it. The blocks' digests are the rows of the next, much smaller, table. No task
holds more than a block of a group, however large the group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgrid.llm.text import documents, stored

WIDTH = 3
LEVELS = 7  # levels hashed within a block
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PROOF = "cast(array() as array<struct<left:string,right:string>>)"


def digest(*parts: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values, each written after its length, so that different rows never look alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts])


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root to which a leaf and a proof lead."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, run: digest(run["left"], node, run["right"]))


def proof_digest(proof: Column | str) -> Column:
    """Digest of all digests of a proof, level by level from the leaf, left to right."""
    return digest(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, a row's number within its ``group`` from 0, and ``size``, the group's rows.

    Range partitions follow one another, so a row's number is the group's rows in earlier partitions
    plus its rank in its own, and a large group is spread over many tasks.
    """
    ranged = stored(
        rows.repartitionByRange("group", *order).withColumn("part", F.spark_partition_id()), "manifest-order"
    )
    by_part = Window.partitionBy("group").orderBy("part")
    counts = (
        ranged.groupBy("group", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("size", F.sum("n").over(Window.partitionBy("group")))
        .withColumn("start", F.sum("n").over(by_part) - F.col("n"))
    )
    rank = F.row_number().over(Window.partitionBy("group", "part").orderBy(*order)) - 1
    numbered = ranged.withColumn("rank", rank).join(counts, ["group", "part"])
    return numbered.withColumn("place", F.col("start") + F.col("rank")).drop("part", "n", "start", "rank")


def _level(k: int) -> tuple[int, Column, Column, Column]:
    """Of level ``k``: the distance of its nodes, whether a row carries one, its place in its run of
    three, and whether the group still has several."""
    distance = WIDTH**k
    node = F.expr(f"place div {distance}")
    return distance, F.col("place") % distance == 0, node % WIDTH, F.col("size") > distance


def _climbed(nodes: DataFrame) -> DataFrame:
    """Hashes the levels of each block. ``run0`` to ``run6`` hold the other digests hashed with a
    row's node; ``hash`` ends as the block's digest on its first row."""
    in_block = Window.partitionBy("group", "block").orderBy("place")
    nodes = nodes.withColumn("block", F.expr(f"place div {WIDTH**LEVELS}"))
    for k in range(LEVELS):
        distance, carries, slot, several = _level(k)
        length = F.least(F.lit(WIDTH), F.ceil(F.col("size") / distance) - F.expr(f"place div {distance}") + slot)
        fetched = nodes.withColumns(
            {
                "back2": F.lag("hash", 2 * distance).over(in_block),
                "back1": F.lag("hash", distance).over(in_block),
                "next1": F.lead("hash", distance).over(in_block),
                "next2": F.lead("hash", 2 * distance).over(in_block),
            }
        )
        run = F.struct(
            F.concat_ws("", F.when(slot == 2, F.col("back2")), F.when(slot >= 1, F.col("back1"))).alias("left"),
            F.concat_ws("", F.when(slot + 1 < length, F.col("next1")), F.when(slot + 2 < length, F.col("next2"))).alias("right"),
        )
        parent = F.when(several, digest("hash", f"run{k}.right")).otherwise(F.col("hash"))
        nodes = (
            fetched.withColumn(f"run{k}", F.when(carries & several, run))
            .withColumn("hash", F.when(carries & (slot == 0), parent))
            .drop("back1", "back2", "next1", "next2")
        )
    return nodes


def _descended(nodes: DataFrame) -> DataFrame:
    """Hands proofs down from each block's first row: a node's proof is its run and its parent's proof."""
    in_block = Window.partitionBy("group", "block").orderBy("place")
    nodes = _climbed(nodes).withColumn("proof", F.expr(NO_PROOF))
    for k in reversed(range(LEVELS)):
        distance, carries, slot, several = _level(k)
        nodes = nodes.withColumns(
            {"back1": F.lag("proof", distance).over(in_block), "back2": F.lag("proof", 2 * distance).over(in_block)}
        )
        above = F.when(slot == 0, F.col("proof")).when(slot == 1, F.col("back1")).otherwise(F.col("back2"))
        own = F.when(several, F.array(f"run{k}")).otherwise(F.expr(NO_PROOF))
        nodes = nodes.withColumn("proof", F.when(carries, F.concat(own, above))).drop(f"run{k}", "back1", "back2")
    return nodes.drop("hash")


def _proved(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``proof`` and what ``top`` returns for each group to numbered nodes.

    ``top`` gets one row per group with its last ``hash``, and adds ``proof`` and other columns.
    """
    block_rows = WIDTH**LEVELS
    tops = stored(
        _climbed(nodes)
        .where(F.col("place") % block_rows == 0)
        .select("group", F.col("block").alias("place"), F.ceil(F.col("size") / block_rows).alias("size"), "hash"),
        "manifest-blocks",
    )
    several = tops.where(F.col("size") > 1).limit(1).count()
    upper = (_proved(tops, top) if several else top(tops)).drop("size").withColumnsRenamed({"place": "block", "proof": "upper"})
    return (
        _descended(nodes)
        .join(upper, ["group", "block"])
        .withColumn("proof", F.concat("proof", "upper"))
        .drop("block", "upper")
    )


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Adds ``subroot`` (of the row's group), ``root`` and ``proof`` to rows that carry a ``leaf`` digest.

    ``proof`` lists, from the leaf's level up, the digests to the left and right of the row's node.
    Groups follow one another in ascending order, a missing group first, and rows within them by
    ``order``, missing values first and ties by their digest. Leaves are not null; columns that
    already bear a name given here are replaced. An empty table gives an empty one.
    """
    added = ("subroot", "root", "proof")
    kept = F.struct(*[c for c in rows.columns if c not in added])
    # A group is wrapped in a struct, so that a missing one is a value like any other.
    leaves = rows.select(
        F.struct(F.col(group).alias("value")).alias("group"), F.col(order).alias("by"), F.col(leaf).alias("hash"), kept.alias("row")
    )

    def across_groups(subroots: DataFrame) -> DataFrame:
        everything = F.struct(F.lit(0).alias("value"))
        each = subroots.select(everything.alias("group"), F.col("group").alias("by"), "hash")
        last = lambda root: root.select("group", "place", F.expr(NO_PROOF).alias("proof"), F.col("hash").alias("root"))
        proofs = _proved(stored(_numbered(each, ["by"]), "manifest-groups"), last)
        return subroots.withColumnRenamed("hash", "subroot").join(
            proofs.select(F.col("by").alias("group"), "root", "proof"), "group"
        )

    numbered = stored(_numbered(stored(leaves, "manifest-leaves"), ["by", "hash"]), "manifest-places")
    return _proved(numbered, across_groups).select("row.*", *added)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, tried on a copy in which every other text has lost its line breaks.

    ``verified`` tells whether the copy's document still leads to the root.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    fields = [F.col(name) for name in DOCUMENT_FIELDS]
    copied = [F.replace("text", F.lit("\n"), F.lit("")) if name == "text" else F.col(name) for name in DOCUMENT_FIELDS]
    leaves = documents(spark, tables_dir).select(
        "doc_id",
        "source",
        row_digest(*fields).alias("leaf"),
        F.when(changed & F.contains("text", F.lit("\n")), row_digest(*copied)).alias("copied"),
    )
    manifest = build_manifest(leaves, "leaf", "source", "doc_id")
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof").alias("proof_sha256"),
        F.when(F.col("copied").isNull(), F.col("leaf")).otherwise(F.col("copied")).alias("copied"),
        "proof",
    ).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", fold("copied", "proof").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
