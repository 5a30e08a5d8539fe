"""Secrets in text: fixed patterns, and random strings found by how badly they tokenize.

A byte-pair vocabulary learned on prose covers words with few tokens; random keys need a token
for every one or two characters. Long strings with a low characters-per-token ratio are reported
as ``random`` unless they are digests of a known length, UUIDs, plain identifiers or embedded files.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.text import documents

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

# Strings worth tokenizing: long, of key characters, and not the content of a data URI.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?<!;base64,)[A-Za-z0-9+/_=-]{20,}")
# Digests in base64 with their label, as in integrity attributes (sha384-...) and key fingerprints (SHA256:...).
LABELLED_DIGEST = re.compile(r"(?i:sha)(?:256[-:][A-Za-z0-9+/]{43}=?|384[-:][A-Za-z0-9+/]{64}|512[-:][A-Za-z0-9+/]{86}(?:==)?)")
LABEL_CHARS = len("sha256:")
UUID = re.compile(r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)  # MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512 in hex
MAX_CHARS_PER_TOKEN = 2.2
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"


@cache
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(value: str, ranks_file: str) -> bool:
    """Whether a string reads like a random key rather than a word, identifier or digest."""
    if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)) or UUID.fullmatch(value):
        return False
    if len(value) in DIGEST_LENGTHS and re.fullmatch("[0-9a-fA-F]+", value):
        return False
    parts = re.split("[_/=+-]+", value)
    if all(re.fullmatch("[A-Z]?[a-z]*|[A-Z]+|[0-9]{1,4}", part) for part in parts):  # snake_case_2, A-B-12
        return False
    return len(value) / len(_encoding(ranks_file).encode_ordinary(value)) < MAX_CHARS_PER_TOKEN


def is_labelled_digest(text: str, start: int, end: int) -> bool:
    """Whether a candidate is a base64 digest, its label being part of it or right before it."""
    starts = (start, max(start - LABEL_CHARS, 0))
    return any(LABELLED_DIGEST.fullmatch(text, first, end) for first in starts)


def find_secrets(text: str | None, ranks_file: str) -> list[tuple[int, int, int]]:
    """(start, index in ``KINDS``, end) of every secret, ascending; offsets count code points."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = sorted(found)
    passed, reach = 0, 0  # fixed spans that start before the candidate's end, and how far they go
    for m in CANDIDATE.finditer(text):
        while passed < len(base) and base[passed][0] < m.end():
            reach = max(reach, base[passed][2])
            passed += 1
        if reach <= m.start() and is_random(m[0], ranks_file) and not is_labelled_digest(text, *m.span()):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def scan_secrets(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` with counts per kind and all spans as ``kind:start:end``, comma-joined.

    ``base_sha256`` digests the spans of the fixed patterns alone, for comparing scans. Null and
    empty texts have no spans. Rows are independent, so repeated rows get equal results. Columns of
    ``docs`` with the names of the result's are replaced.
    """

    names = [field.split()[0] for field in SPANS.split(", ")]

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        joined = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        for texts in batches:
            rows = []
            for value in texts:
                spans = find_secrets(value, ranks_file)
                counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
                base = joined(s for s in spans if s[1] != 3)
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), joined(spans)))
            yield pd.DataFrame(rows, columns=names)

    found = F.pandas_udf(scan, SPANS)(F.col(text))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*others, found.alias("_found")).select(*others, "_found.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document. ``TOKENIZER_DIR`` names the folder with the vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return scan_secrets(docs, ranks).drop("text")
