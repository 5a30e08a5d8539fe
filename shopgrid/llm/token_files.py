"""Token ids of a corpus in seekable Zstandard files.

Each file holds a run of documents in ascending id order, as little-endian unsigned 32-bit token
ids. Documents are packed whole into independent Zstandard frames, so a reader decompresses only
the frames of the documents it wants. A file ends with two skippable frames: the document index
(ids and token counts), and the seek table of the public Zstandard seekable format, which lists
each frame's compressed size, size and checksum. Other Zstandard tools read the files as plain ids.
"""

from __future__ import annotations

import os
import posixpath
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import BinaryIO

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.text import documents, stored
from shopgrid.storage import new_run_dir

INDEX_MAGIC = 0x184D2A50
SEEK_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME_BYTES = 256 << 10
MAX_CACHED_WORDS = 1 << 20
BATCH_TEXTS = 200  # texts whose new words are encoded together
NO_ID = np.iinfo(np.int64).min  # stands for a missing document id in the index


class WordEncoder:
    """Token ids of words, each distinct word encoded once.

    For tokenizers that ignore letter case, drop white space and cut words at it and at punctuation.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.ends = np.array([i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")])
        self.known: dict[bytes, bytes] = {}

    def _one_by_one(self, words: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        self.known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(words, encoded))

    def _together(self, words: list[bytes]) -> None:
        """Encode words of letters as one text and cut its ids where a word ends."""
        text = b" ".join(words).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(np.isin(ids, self.ends)) + 1).tolist()
        if len(ends) != len(words):  # a letter that lower case turns into several characters
            return self._one_by_one(words)
        data = ids.tobytes()
        self.known.update((word, data[4 * a : 4 * b]) for word, a, b in zip(words, [0, *ends], ends))

    def learn(self, words: Iterable[bytes]) -> None:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        ended, letters, others = [], set(), set()
        for word in set(words):
            if word not in self.known:
                core = word.rstrip(b".,;:!?")
                if core and core.decode().isalpha():
                    letters.add(core)
                    if core != word:
                        ended.append((word, core, word[len(core) :]))
                        others.add(word[len(core) :])
                else:
                    others.add(word)
        if letters := [word for word in letters if word not in self.known]:
            self._together(letters)
        if others := [word for word in others if word not in self.known]:
            self._one_by_one(others)
        self.known.update((word, self.known[core] + self.known[mark]) for word, core, mark in ended)

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "replace").lower().split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self.learn(words)
            return b"".join(map(self.known.__getitem__, words))


_encoder = cache(WordEncoder)


def encode_texts(texts: Sequence[str | None], tokenizer_file: str, end_id: int) -> Iterator[bytes]:
    """Token ids of each text with ``end_id`` after them, as bytes.

    A null text counts as empty and yields the end id alone.
    """
    encoder = _encoder(tokenizer_file)
    end = struct.pack("<I", end_id)
    for k in range(0, len(texts), BATCH_TEXTS):
        batch = texts[k : k + BATCH_TEXTS]
        encoder.learn(word for text in batch if text for word in text.encode("utf-8", "replace").lower().split())
        for text in batch:
            yield encoder.encode(text) + end


def write_file(out: BinaryIO, rows: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (document id, token bytes) rows in order; returns the numbers of documents and tokens."""
    compressor = zstandard.ZstdCompressor(level=3)
    ids: list[int] = []
    counts: list[int] = []
    frames: list[tuple[int, int, int]] = []
    pending: list[bytes] = []
    size = 0

    def close_frame() -> None:
        nonlocal size
        data = b"".join(pending)
        packed = compressor.compress(data)
        out.write(packed)
        frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        pending.clear()
        size = 0

    for doc_id, data in rows:
        if pending and size + len(data) > FRAME_BYTES:
            close_frame()
        ids.append(NO_ID if doc_id is None else doc_id)
        counts.append(len(data) // 4)
        pending.append(data)
        size += len(data)
    if pending:
        close_frame()
    index = compressor.compress(np.array(ids, "<i8").tobytes() + np.array(counts, "<i8").tobytes())
    out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
    # The index is a frame of size 0 in the seek table, so that table still covers the whole file.
    frames.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
    table = b"".join(struct.pack("<III", *frame) for frame in frames)
    footer = struct.pack("<IBI", len(frames), HAS_CHECKSUMS, FOOTER_MAGIC)
    out.write(struct.pack("<II", SEEK_MAGIC, len(table) + len(footer)) + table + footer)
    return len(ids), sum(counts)


def read_index(source: BinaryIO) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, token counts, frames) of a file; a frame is (offset, compressed size, size, checksum)."""
    source.seek(0, 2)
    end = source.tell()
    source.seek(end - 9)
    n_frames, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
        raise ValueError("not a seekable token file")
    source.seek(end - 9 - 12 * n_frames)
    table = np.frombuffer(source.read(12 * n_frames), "<u4").reshape(-1, 3).astype(np.int64)
    offsets = np.cumsum(table[:, 0]) - table[:, 0]
    source.seek(int(offsets[-1]) + 8)
    index = np.frombuffer(zstandard.ZstdDecompressor().decompress(source.read(int(table[-1, 0]) - 8)), "<i8")
    ids, counts = index[: len(index) // 2], index[len(index) // 2 :]
    return ids, counts, np.column_stack([offsets, table])[:-1]


def read_documents(
    source: BinaryIO, wanted: Callable[[np.ndarray], np.ndarray] | None = None
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(document id, tokens before it in the file, its token ids), in file order.

    ``wanted`` maps the array of document ids to a mask; only frames holding a wanted document
    are read. A frame that doesn't match its checksum raises ValueError.
    """
    ids, counts, frames = read_index(source)
    starts = np.cumsum(counts) - counts
    mask = np.ones(len(ids), bool) if wanted is None else wanted(ids)
    frame_starts = (np.cumsum(frames[:, 2]) - frames[:, 2]) // 4
    frame_of = np.searchsorted(frame_starts, starts, side="right") - 1
    loaded, tokens = -1, np.empty(0, "<u4")
    for k in np.flatnonzero(mask):
        if frame_of[k] != loaded:
            loaded = frame_of[k]
            offset, packed, size, checksum = map(int, frames[loaded])
            source.seek(offset)
            data = zstandard.ZstdDecompressor().decompress(source.read(packed), max_output_size=size)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError(f"damaged frame {loaded}")
            tokens = np.frombuffer(data, "<u4")
        at = int(starts[k] - frame_starts[loaded])
        yield None if ids[k] == NO_ID else int(ids[k]), int(starts[k]), tokens[at : at + int(counts[k])]


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def write_token_files(
    docs: DataFrame, out_dir: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every document and write the token files; returns (part, path, n_docs, n_tokens) per file.

    Files follow one another in ascending ``doc_id`` (missing ids first); rows with equal ids follow
    their texts. A task writes under a name of its own attempt and then renames the file, so a task
    that runs again replaces its own output. An empty table gives no file.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get()
        rows = (
            row
            for batch in batches
            for row in zip(
                (None if missing else int(i) for i, missing in zip(batch["id"], batch["missing"])),
                encode_texts(batch["text"].tolist(), tokenizer_file, end_id),
            )
        )
        first = next(rows, None)
        if first is None:
            return
        path = posixpath.join(out_dir, f"tokens-{task.partitionId():06d}.zst")
        store, target = _filesystem(path)
        store.create_dir(posixpath.dirname(target), recursive=True)
        attempt = f"{target}.{task.taskAttemptId()}"
        with store.open_output_stream(attempt) as out:
            n_docs, n_tokens = write_file(out, (row for part in ([first], rows) for row in part))
        store.move(attempt, target)
        yield pd.DataFrame({"part": [task.partitionId()], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = docs.select(
        F.coalesce(F.col(doc_id), F.lit(0)).cast("long").alias("id"),
        F.col(doc_id).isNull().alias("missing"),
        F.col(text).alias("text"),
    )
    by_id = [F.col("missing").desc(), F.col("id")]
    written = (
        ordered.repartitionByRange(*by_id)
        .sortWithinPartitions(*by_id, "text")
        .mapInPandas(write, "part int, path string, n_docs long, n_tokens long")
    )
    return stored(written, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every document back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    # One row per file reaches the driver: what comes before a file is a running sum over files.
    sizes = sorted((row["part"], row["n_tokens"]) for row in files.select("part", "n_tokens").toLocalIterator())
    before = dict(zip((part for part, _ in sizes), np.cumsum([0, *(n for _, n in sizes)]).tolist()))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, path in zip(batch["part"], batch["path"]):
                store, target = _filesystem(path)
                with store.open_input_file(target) as source:
                    rows = [
                        (doc_id, before[part] + start, len(ids), zlib.crc32(ids.tobytes()))
                        for doc_id, start, ids in read_documents(source)
                    ]
                frame = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield frame.astype({"doc_id": "Int64"})

    spread = files.select("part", "path").repartition(max(1, len(sizes)), "part")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back. ``TOKENIZER_DIR`` names the vocabulary folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(documents(spark, tables_dir), new_run_dir(spark, "token-files"), tokenizer, end_id=1)
    return read_token_files(files)
