"""Packing tokenized documents into training windows of near-equal length.

Documents are tokenized and cut into pieces.  Full windows stand alone; the
remaining pieces are divided over windows by Karmarkar-Karp differencing: the two
most uneven partial divisions are merged, the fullest windows of one with the
emptiest of the other, until one division is left.  If a window then exceeds
its capacity, the number of windows rises and the division is made anew.

Each task packs the documents it reads, some hundred windows at a time, so
nothing is shuffled and memory is bounded.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 4096
PIECE = 1024  # longest piece of what remains of a document after full windows
GROUP = 128  # windows divided at once
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 600_000
# Python splits at these, tokenizers don't count them as white space.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokenizer(dict):
    """Token ids of texts, for byte-level tokenizers that never join characters across white space.

    Maps each word to its ids, as 4-byte little-endian numbers, and works them out
    when a word is first seen.  Usual words are split here as the tokenizer's
    own pattern would, so that their parts are shared between words too; others go
    through the whole tokenizer.
    """

    # Printable ASCII and Latin letters with a plain lower case, that no normalization changes.
    usual = re.compile("[!-~À-ÖØ-öø-įı-ňŊ-ž]+")
    part = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ž]+|[0-9]|[^a-z0-9ß-öø-ž]+")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        # Stands each character for the ones that byte-level tokenizers write for its bytes.
        written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: written.pre_tokenize_str(chr(c))[0][0] for c in range(161, 383)}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            written = part if part.isascii() else part.translate(self.letters)
            found = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(written)])
            self.parts[part] = found
        return found

    def __missing__(self, word: str) -> bytes:
        if self.usual.fullmatch(word) and "<|" not in word:
            ids = b"".join(map(self._part, self.part.findall(word.lower())))
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) + len(self.parts) > CACHED_WORDS:
            self.clear()
            self.parts.clear()
        return self._whole(text) if SEPARATORS.search(text) else b"".join(map(self.__getitem__, text.split()))


_tokenizers: dict[str, WordTokenizer] = {}  # one per path and worker process


def divide(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Karmarkar-Karp division of items over windows: each item's window, each window's sum."""
    # A partial division has its windows' sums in falling order and what is in each:
    # an item, or two contents merged earlier, or -1 for nothing.
    parts, heap = {}, []
    for item, length in enumerate(lengths):
        sums, inside = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], inside[0] = length, item
        parts[item] = sums, inside
        heap.append((-int(length) if windows > 1 else 0, item))
    heapq.heapify(heap)
    merged, free = [], len(lengths)
    while len(heap) > 1:
        one, two = (parts.pop(heapq.heappop(heap)[1]) for _ in range(2))
        sums = one[0] + two[0][::-1]
        merged.append((free, one[1], two[1][::-1]))
        order = np.argsort(-sums, kind="stable")
        parts[free] = sums[order], free + order
        heapq.heappush(heap, (int(sums[order[-1]] - sums[order[0]]), free))
        free += windows
    sums, inside = parts.popitem()[1]
    window = np.full(free + 1, -1)  # the last entry takes what is said of nothing
    window[inside] = np.arange(windows)
    for first, one, two in reversed(merged):
        window[one] = window[two] = -1
        window[one] = np.where(one >= 0, window[first:first + windows], -1)
        window[two] = np.where(two >= 0, window[first:first + windows], -1)
    return window[:len(lengths)], sums


def fill(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Each piece's window, in as few windows as differencing keeps within capacity.

    Neighbouring short pieces are divided as one item, so there are few items however short the pieces.
    Smaller items are tried where large ones would need 2 % more windows than the pieces fill.
    """
    least = max(1, -(-int(lengths.sum()) // capacity))
    for share, most in ((4, 1.02 * least), (8, np.inf)):
        _, item = np.unique((np.cumsum(lengths) - lengths) // (capacity // share), return_inverse=True)
        sizes = np.bincount(item, lengths).astype(np.int64)
        windows = least
        while windows <= max(most, least + 1):
            window, sums = divide(sizes, windows)
            if sums.max() <= capacity:
                return window[item]
            windows += 1


def cut(length: int, capacity: int, piece: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full windows, then shorter pieces."""
    full = length - length % capacity
    return ([(at, capacity) for at in range(0, full, capacity)]
            + [(at, min(piece, length - at)) for at in range(full, length, piece)])


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, piece: int = PIECE, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with its place in a training window.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids it holds,
    ``ids`` are these as 4-byte little-endian numbers; ``sequence_id`` and
    ``offset`` say where they go.  ``tokenizer`` is a file that every executor can
    open.  Null and empty texts have the one id ``end_id``, that ends each document.
    Repeated rows are packed each time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizers.get(tokenizer)
        if words is None:
            words = _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        waiting = 0

        def packed(rows: list[tuple], window: np.ndarray) -> pa.RecordBatch:
            order = np.argsort(window, kind="stable")
            lengths = np.array([rows[i][2] for i in order])
            before = np.cumsum(lengths) - lengths
            first = np.concatenate([[True], np.diff(window[order]) > 0])
            offsets = before - np.maximum.accumulate(np.where(first, before, 0))
            columns = list(zip(*[rows[i] for i in order]))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), pa.array(columns[1], pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.int64()),
                 pa.array(window[order] + number, pa.int64()), pa.array(offsets, pa.int64())],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            kind = batch.schema.field("id").type
            whole = []
            for doc, body in zip(batch["id"].to_pylist(), batch["text"]):
                ids = words.encode(body.as_py() or "") + end
                total = len(ids) // 4
                for start, length in cut(total, capacity, piece):
                    row = (doc, start, length, ids[4 * start:4 * (start + length)], total)
                    (whole if length == capacity else held).append(row)
                    waiting += length % capacity
                if len(whole) >= GROUP:
                    yield packed(whole, np.arange(len(whole)))
                    number, whole = number + len(whole), []
                if waiting >= GROUP * capacity:
                    window = fill(np.array([r[2] for r in held]), capacity)
                    yield packed(held, window)
                    number, held, waiting = number + int(window.max()) + 1, [], 0
            if whole:
                yield packed(whole, np.arange(len(whole)))
                number += len(whole)
        if held:
            yield packed(held, fill(np.array([r[2] for r in held]), capacity))

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids binary, "
                                "doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", key)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
