"""Numbers of tokens of whole texts, by a byte-pair tokenizer compiled into a finite-state transducer.

The transducer reads a word letter by letter and adds a number at each step; after the last letter
the sum is the word's number of tokens. Its states are made when first needed.

Merges leave exactly one way to end a text at each position: the last token must be one that merges
keep apart from the token before it. So a state needs, for each place at which a longer token may
have begun, the letters read since, the token before it, and how the counts differ.

Texts are cut into chunks of bounded length anywhere, even inside a word. White space brings the
transducer back to its first state, so what a chunk does to any state is fixed by three values: the
letters before its first white space, the tokens between its first and last, and the letters after
its last. These maps compose associatively, in pairs and then pairs of pairs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.text import documents

CHUNK_CHARS = 1 << 16
MAX_WORDS = 1 << 19  # words whose counts a task remembers
MAX_STATES = 1 << 18
NEVER = 1 << 30
TOKEN_LIMIT = 2048

# How the vocabulary's own splitter cuts words of printable ASCII characters.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
PRINTABLE = re.compile(r"[!-~]+")


class Merges:
    """The merges of a vocabulary: when each token is made, and of which two.

    Symbols are the characters of the vocabulary; the last one of a word carries the word-end mark.
    """

    def __init__(self, merges: list, end: str) -> None:
        self.rank = {tuple(pair): k for k, pair in enumerate(merges)}
        self.made = {left + right: k for (left, right), k in self.rank.items()}
        self.parts = {left + right: (left, right) for left, right in self.rank}
        self.end = end

    def apart(self, left: str, right: str, until: int = NEVER) -> bool:
        """Whether no merge before number ``until`` joins the two tokens where they meet.

        Goes back in time: the younger of the two tokens at the seam is taken apart, and a merge
        across the seam counts if it came before the tokens on both sides were merged further.
        """
        left_until = right_until = until
        while True:
            joined = self.rank.get((left, right), NEVER)
            if joined < left_until and joined <= right_until and joined < until:
                return False
            left_made, right_made = self.made.get(left, -1), self.made.get(right, -1)
            if left_made > right_made:
                left_until, left = left_made, self.parts[left][1]
            elif right_made >= 0:
                right_until, right = right_made, self.parts[right][0]
            else:
                return True

    def tokens(self) -> Iterator[str]:
        """Tokens that merges do make from their own letters."""
        whole: set[str] = set()
        for (left, right), k in self.rank.items():
            if all(part in whole or part not in self.made for part in (left, right)) and self.apart(left, right, k):
                whole.add(left + right)
                yield left + right

    def symbols(self, token: str) -> list[str]:
        """The letters of a token, the last one with its word-end mark if there is one."""
        if token.endswith(self.end) and len(token) > len(self.end):
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)


class State(dict):
    """Steps from one state: letter -> (next state, tokens added)."""

    def __init__(self, transducer: Transducer, open_tokens: tuple) -> None:
        self.transducer = transducer
        self.open_tokens = open_tokens

    def __missing__(self, symbol: str) -> tuple[State, int]:
        step = self[symbol] = self.transducer.step(self.open_tokens, symbol)
        return step


class Transducer:
    """Counts the tokens of a word of vocabulary characters."""

    def __init__(self, merges: Merges) -> None:
        self.apart = cache(merges.apart)
        self.end = merges.end
        self.tree: dict = {}
        for token in merges.tokens():
            node = self.tree
            for symbol in merges.symbols(token):
                node = node.setdefault(symbol, {})
            node[None] = token
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = State(self, ((self.tree, None, 0),))

    def step(self, open_tokens: tuple, symbol: str) -> tuple[State, int]:
        """Read a letter: find the one token that can end here, and keep the longer ones open.

        An open token is (its letters so far, as a place in the tree; the token before it; the count
        there less the count here).
        """
        last, added = symbol, open_tokens[-1][2] + 1  # the letter alone, after the token that ends before it
        still_open = []
        for node, before, less in open_tokens:
            longer = node.get(symbol)
            if longer is not None:
                token = longer.get(None)
                if token is not None and (before is None or self.apart(before, token)):
                    last, added = token, less + 1
                still_open.append((longer, before, less))
        kept = [(node, before, less - added) for node, before, less in still_open if len(node) > (None in node)]
        kept.append((self.tree, last, 0))
        key = tuple((id(node), before, less) for node, before, less in kept)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = State(self, tuple(kept))
        return state, added

    def count(self, word: str) -> int:
        state, total = self.start, 0
        for letter in word[:-1]:
            state, added = state[letter]
            total += added
        total += state[word[-1] + self.end][1]
        if len(self.states) > MAX_STATES:
            self.forget()
        return total


class WordCounts(dict):
    """Word between white space (UTF-8) -> its number of tokens, for each word met so far."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = re.compile("|".join(re.escape(t["content"]) for t in described["added_tokens"]) or "(?!)")
        model = described["model"]
        self.transducer = Transducer(Merges(model["merges"], model["end_of_word_suffix"]))

    def _ordinary(self, text: str) -> int:
        if PRINTABLE.fullmatch(text):
            pieces = PIECES.findall(text.lower())
        else:
            pieces = [piece for piece, _ in self.split(self.normalize(text))]
        return sum(map(self.transducer.count, pieces))

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        parts = self.special.split(text)
        count = len(parts) - 1 + sum(self._ordinary(part) for part in parts if part)
        if len(self) >= MAX_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = count
        return count

    def total(self, words: list[bytes]) -> int:
        return sum(map(self.__getitem__, words))


@cache
def word_counts(tokenizer_file: str) -> WordCounts:
    """One dictionary for all batches of a Python worker."""
    return WordCounts(tokenizer_file)


# What a chunk does: (whether it has white space, letters before, tokens between, letters after).
# Without white space, all its letters are "before".
StateMap = tuple[bool, bytes, int, bytes]
NOTHING: StateMap = (False, b"", 0, b"")


def chunk_map(chunk: str, counts: WordCounts) -> StateMap:
    data = chunk.encode("utf-8", "replace")
    words = data.split()
    if len(words) == 1 and len(words[0]) == len(data) or not data:
        return False, data, 0, b""
    before = words.pop(0) if words and not data[:1].isspace() else b""
    after = words.pop() if words and not data[-1:].isspace() else b""
    return True, before, counts.total(words), after


def then(first: StateMap, second: StateMap, counts: WordCounts) -> StateMap:
    """The map of two neighbouring chunks together."""
    spaced, before, between, after = first
    if not spaced:
        return second[0], before + second[1], second[2], second[3]
    if not second[0]:
        return True, before, between, after + second[1]
    met = after + second[1]
    return True, before, between + (counts[met] if met else 0) + second[2], second[3]


def compose(maps: list[StateMap], counts: WordCounts) -> int:
    """Tokens of a text from the maps of its chunks, joined in pairs and then pairs of pairs."""
    while len(maps) > 1:
        maps = [then(*pair, counts) if len(pair) == 2 else pair[0] for pair in (maps[k : k + 2] for k in range(0, len(maps), 2))]
    _, before, between, after = maps[0] if maps else NOTHING
    return between + counts.total([word for word in (before, after) if word])


def count_tokens(
    docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row: UTF-8 bytes, and tokens as the tokenizers library counts them.

    For byte-level vocabularies with word-end marks, which drop white space. A missing text counts
    as empty. Rows with equal or missing ids each give a row; other columns are not read, so their
    names can't clash. An empty table gives none.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    whole = F.length(content) <= chunk_chars
    chunks = F.when(whole, F.array(content)).otherwise(
        F.regexp_extract_all(content, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    )
    cut = docs.select(
        F.col(doc_id).alias("doc"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        F.xxhash64(content).alias("digest"),
        F.posexplode(chunks).alias("place", "chunk"),
    )
    row = "doc {0}, n_bytes long, ".format(docs.schema[doc_id].dataType.simpleString())
    text_key = ["doc", "n_bytes", "digest"]
    map_columns = ["place", "spaced", "before", "between", "after"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = word_counts(tokenizer_file)
        for batch in batches:
            maps = pd.DataFrame([chunk_map(chunk, counts) for chunk in batch.pop("chunk")], columns=map_columns[1:])
            yield pd.concat([batch, maps], axis=1)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = word_counts(tokenizer_file)
        for batch in batches:
            batch["n_tokens"] = [
                compose([(m["spaced"], bytes(m["before"]), m["between"], bytes(m["after"])) for m in maps], counts)
                for maps in batch.pop("maps")
            ]
            yield batch

    maps = cut.mapInPandas(
        read, row + "digest long, place int, spaced boolean, before binary, between long, after binary"
    )
    # Equal rows are one group, counted, so that repeats never pile up in a task.
    texts = (
        maps.groupBy(*text_key, *map_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*text_key)
        .agg(F.array_sort(F.collect_list(F.struct(*map_columns))).alias("maps"), F.max("copies").alias("copies"))
    )
    totals = texts.select("doc", "n_bytes", "maps", "copies").mapInPandas(join, row + "copies long, n_tokens long")
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return totals.select(F.col("doc").alias(doc_id), "n_bytes", "n_tokens", each.alias("_")).drop("_")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they pass a context of 2048. ``TOKENIZER_DIR`` names the vocabulary folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(documents(spark, tables_dir), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
