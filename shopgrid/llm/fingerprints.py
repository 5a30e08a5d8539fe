"""SimHash fingerprints of texts, and a search for all fingerprints within a Hamming radius.

Every word votes on 64 bits with the signs of its hash, and longer words weigh more, because short
ones are common to most texts. Texts that share most of their wording
agree in most bits. For the search, fingerprints are cut into blocks: two fingerprints within
``radius`` bits agree exactly on at least two of ``radius + 2`` blocks, so one equi-join per pair
of blocks finds them all. Two fingerprints may agree on many pairs of blocks; the join lets them meet on
the first one only.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgrid.llm.text import whole_text, words

BITS = 64
# Nine in ten pairs of texts that share three quarters of their five-word shingles differ in at most so many bits.
NEAR_BITS = 9
# A sum of votes fits 16 bits for up to 500 words of the greatest weight, 64, so one 64-bit sum
# counts the votes on four bits at once.
MAX_WEIGHT_ROOT = 8
CHUNK_WORDS = 500
LANES = 0x0001000100010001


def fingerprint_bits(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One 64-bit fingerprint (``bits``) per distinct ``keys``, which should identify a text.

    Null, empty and blank texts get fingerprint 0. Equal texts get equal fingerprints.
    """
    terms = docs.select(*keys, F.posexplode_outer(words(F.lower(whole_text(text)))).alias("_place", "_word"))
    root = F.greatest(F.least(F.length("_word") - 2, F.lit(MAX_WEIGHT_ROOT)), F.lit(1))
    votes = terms.select(
        *keys,
        F.floor(F.col("_place") / CHUNK_WORDS).alias("_chunk"),
        F.xxhash64("_word").alias("_hash"),
        F.when(F.col("_word").isNull(), 0).otherwise(root * root).cast("long").alias("_weight"),
    )
    four_bits = lambda i: F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(LANES)) * F.col("_weight")
    chunks = votes.groupBy(*keys, "_chunk").agg(
        F.sum("_weight").alias("_all"), *[F.sum(four_bits(i)).alias(f"_b{i}") for i in range(16)]
    )
    in_favour = lambda bit: F.shiftrightunsigned(f"_b{bit % 16}", bit // 16 * 16).bitwiseAND(F.lit(0xFFFF))
    sums = chunks.groupBy(*keys).agg(
        F.sum("_all").alias("_all"), *[F.sum(in_favour(bit)).alias(f"_b{bit}") for bit in range(BITS)]
    )
    bits = F.lit(0).cast("long")
    for bit in range(BITS):
        won = (2 * F.col(f"_b{bit}") > F.col("_all")).cast("long")
        bits = bits.bitwiseOR(F.shiftleft(won, bit))
    return sums.select(*keys, bits.alias("bits"))


def as_text(bits: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def _block_masks(radius: int) -> list[Column]:
    """Masks of the blocks into which a fingerprint is cut."""
    n = radius + 2
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask).cast("long") for mask in masks]


def _block_keys(bits: Column, radius: int) -> Column:
    """The values that two fingerprints within ``radius`` share at least one of, each with its two blocks."""
    return F.array(*[
        F.struct(F.lit(i).alias("first"), F.lit(j).alias("second"), bits.bitwiseAND(a.bitwiseOR(b)).alias("block"))
        for (i, a), (j, b) in combinations(enumerate(_block_masks(radius)), 2)
    ])


def _meet_first(difference: Column, second: Column, radius: int) -> Column:
    """Whether two fingerprints agree on just one block before ``second``, so on no earlier pair of blocks."""
    agree = [((difference.bitwiseAND(mask) == 0) & (second > i)).cast("int") for i, mask in enumerate(_block_masks(radius))]
    return reduce(lambda a, b: a + b, agree) == 1


def count_near(queries: DataFrame, fingerprints: DataFrame, radius: int = NEAR_BITS) -> DataFrame:
    """For each distinct ``bits`` of ``queries``: how many rows of ``fingerprints`` lie within ``radius`` bits.

    Rows with equal fingerprints are counted before the join, so a large group of copies costs one
    row. Returns (bits, n_near).
    """
    tables = lambda df, name: df.select(F.col("bits").alias(name), *[c for c in df.columns if c != "bits"], F.explode(_block_keys(F.col("bits"), radius)).alias("key"))
    stock = fingerprints.groupBy("bits").agg(F.count("*").alias("n"))
    difference = F.col("bits").bitwiseXOR(F.col("other"))
    near = (F.bit_count(difference) <= radius) & _meet_first(difference, F.col("key.second"), radius)
    found = tables(queries.select("bits").distinct(), "bits").join(tables(stock, "other"), "key").where(near)
    return found.groupBy("bits").agg(F.sum("n").alias("n_near"))
