"""Phrases whose words keep together, found with stripes.

Every phrase of up to three words keys a stripe: a counter of the words that
follow it.  Tasks fill stripes from the texts they read, and these are merged
element by element.  A merged stripe gives the longer phrases, with the count of
the phrase before them and the most that any one of them covers of it.

Phrases are counted by length, the shortest first.  A phrase is only frequent if
both phrases one word shorter within it are, so that texts are searched with a
bit map of these, whose size is fixed.  Bits set by chance let some rare phrases
be counted too; the counts themselves are exact.

Words stand for themselves by 64-bit fingerprints while they are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LONGEST = 4  # words
LEAST = 30  # occurrences of a frequent phrase
REPORTED = 2000  # phrases of each language
COVERED = 80  # per cent of its occurrences within one longer phrase make a phrase superfluous
SCALE = 2_000_000
UNKNOWN = "und"

CHUNK = 1 << 20  # bytes of text worked on at once; a longer piece is taken whole
HELD = 1 << 20  # counts a task holds before it passes them on
BITS = 26  # the bit map has two to the power of this many
WIDE = 1000  # a phrase with more than one in so many occurrences has its stripe divided

SEPARATES = np.zeros(256, np.int32)
SEPARATES[[*b".,;:!?", *range(10, 14)]] = 1
IN_WORD = SEPARATES == 0
IN_WORD[[9, 32]] = False
Counts = tuple[np.ndarray, np.ndarray, np.ndarray]  # phrase, next word, count


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return keys ^ (keys >> np.uint64(33))


def _joined(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Fingerprints of phrases with a word after them."""
    return _mixed(phrase * np.uint64(0x9E3779B97F4A7C15) + word)


VALUES = _mixed(np.arange(1, 257, dtype=np.uint64))
VALUES[65:91] = VALUES[97:123]  # A to Z count as a to z
BASE = 0x2545F4914F6CDD1D
_powers: list[np.ndarray] = [np.ones(0, np.uint64)] * 2  # of BASE and of its inverse


def _powers_up_to(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(max(size, CHUNK + 1), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def words_of(texts: pa.BinaryArray, seeds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Words of texts: bytes, starts, ends, fingerprints, pieces and rows, some at a time.

    Every text must end with a separator.  Fingerprints depend on the text's seed too.
    """
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        size = CHUNK
        while True:  # up to the last separator
            part = data[at:min(at + size, end)]
            breaks = SEPARATES[part]
            last = len(part) - int(np.argmax(breaks[::-1]))
            if breaks[last - 1]:
                break
            size *= 2
        part, breaks = part[:last], breaks[:last]
        edges = np.flatnonzero(np.diff(IN_WORD[part].view(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        powers, inverse = _powers_up_to(last + 1)
        sums = np.zeros(last + 1, np.uint64)
        np.cumsum(VALUES[part] * powers[:last], out=sums[1:])
        row = np.searchsorted(offsets, at + starts, "right") - 1
        keys = _mixed((sums[ends] - sums[starts]) * inverse[starts] + seeds[row])
        yield part, starts, ends, keys, np.cumsum(breaks)[starts], row
        at += last


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    return words_of(batch["text"], batch["seed"].to_numpy(zero_copy_only=False).view(np.uint64))


def _merged(phrase: np.ndarray, word: np.ndarray, count: np.ndarray) -> Counts:
    """Counts added element by element, in order of phrase and word."""
    order = np.lexsort((word, phrase))
    phrase, word = phrase[order], word[order]
    new = np.ones(len(order), bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (word[1:] != word[:-1])
    first = np.flatnonzero(new)
    return phrase[first], word[first], np.add.reduceat(count[order], first) if len(order) else count


def _all(held: list[Counts]) -> Counts:
    return _merged(*[np.concatenate(column) for column in zip(*held)])


def _texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    name = F.coalesce(F.col(lang), F.lit(UNKNOWN))
    return docs.select(F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n")).cast("binary").alias("text"),
                       name.alias("lang"), F.xxhash64(name).alias("seed"))


def _frequent_words(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``count`` and ``key`` of words, and of the empty phrase, which stands for all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def together() -> tuple:
            keys, counts, langs, words = (list(column) for column in zip(*held))
            unique, first, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            totals = np.bincount(back, np.concatenate(counts)).astype(np.int64)
            return unique, totals, pa.concat_arrays(langs).take(pa.array(first)), pa.concat_arrays(words).take(pa.array(first))

        def rows(keys: np.ndarray, counts: np.ndarray, langs: pa.Array, words: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([langs, words, pa.array(counts), pa.array(keys.view(np.int64))],
                                              ["lang", "phrase", "count", "key"])

        for batch in batches:
            for data, starts, ends, keys, _, row in _words(batch):
                unique, first, counts = np.unique(keys, return_index=True, return_counts=True)
                lengths = ends[first] - starts[first]
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                letters = data[np.repeat(starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])]
                letters = np.where((letters >= 65) & (letters < 91), letters + 32, letters).astype(np.uint8)
                words = pa.Array.from_buffers(pa.string(), len(first), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
                held.append((unique, counts, batch["lang"].take(pa.array(row[first])), words))
                per_row, seen = np.bincount(row), np.unique(row)
                nothing = pa.array([""] * len(seen), pa.string())
                seeds = batch["seed"].to_numpy(zero_copy_only=False).view(np.uint64)[seen]
                held.append((seeds, per_row[seen], batch["lang"].take(pa.array(seen)), nothing))
            if sum(len(h[0]) for h in held) > HELD // 4:
                held = [together()]
                if len(held[0][0]) > HELD // 8:
                    yield rows(*held.pop())
        if held:
            yield rows(*together())

    return (texts.mapInArrow(run, "lang string, phrase string, count long, key long")
            .groupBy("lang", "phrase").agg(F.sum("count").alias("count"), F.min("key").alias("key"))
            .where((F.col("count") >= least) | (F.col("phrase") == "")))


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A bit map of ``key``, 64 bits to a number."""
    place = F.shiftrightunsigned("key", 64 - BITS)
    found = (keys.groupBy(F.shiftright(place, 6).alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITS}) & 63 as int))")).alias("bits"))
             .toArrow())
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _stripe_rows(counts: Counts, wide: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per stripe, or part of one if its phrase is among ``wide``."""
    phrase, word, count = counts
    part = np.where(np.isin(phrase, wide), word >> np.uint64(58), np.uint64(0)).astype(np.int32)
    new = np.ones(len(phrase), bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(new)
    limits = np.append(first, len(phrase)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(limits), pa.array(values.view(np.int64))) for values in (word, count)]
    rows = pa.RecordBatch.from_arrays(
        [pa.array(phrase[first].view(np.int64)), pa.array(part[first]), *lists], ["prefix", "part", "next", "count"])
    for at in range(0, rows.num_rows, 10_000):
        yield rows.slice(at, 10_000)


def _longer(texts: DataFrame, length: int, bits: np.ndarray, wide: np.ndarray, least: int) -> DataFrame:
    """Frequent phrases of ``length`` words, as ``prefix``, ``next``, ``count`` and ``key``.

    ``bits`` has those one word shorter.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Counts] = []
        for batch in batches:
            for _, _, _, words, piece, _ in _words(batch):
                if len(words) < length:
                    continue
                phrase = words
                for more in range(1, length - 1):
                    phrase = _joined(phrase[:-1], words[more:])
                known = _has(bits, phrase)
                at = np.flatnonzero(known[:-1] & known[1:] & (piece[:1 - length] == piece[length - 1:]))
                held.append(_merged(phrase[at], words[at + length - 1], np.ones(len(at), np.int64)))
            if sum(len(h[0]) for h in held) > HELD:
                held = [_all(held)]
                if len(held[0][0]) > HELD // 2:
                    yield from _stripe_rows(held.pop(), wide)
        if held:
            yield from _stripe_rows(_all(held), wide)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(counts: Counts) -> pa.RecordBatch:
            phrase, word, count = [column[counts[2] >= least] for column in counts]
            return pa.RecordBatch.from_arrays(
                [pa.array(c.view(np.int64)) for c in (phrase, word, count, _joined(phrase, word))],
                ["prefix", "next", "count", "key"])

        held = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            prefix = batch["prefix"].to_numpy().view(np.uint64)
            sizes = batch["next"].value_lengths().to_numpy()
            held = _all([held, (np.repeat(prefix, sizes), batch["next"].flatten().to_numpy().view(np.uint64),
                                batch["count"].flatten().to_numpy())])
            going = held[0] == prefix[-1]  # more of its stripe may follow
            yield frequent(tuple(column[~going] for column in held))
            held = tuple(column[going] for column in held)
        yield frequent(held)

    stripes = texts.mapInArrow(fill, "prefix long, part int, next array<long>, count array<long>")
    return (stripes.repartition("prefix", "part").sortWithinPartitions("prefix")
            .mapInArrow(merge, "prefix long, next long, count long, key long"))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                     least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of up to ``longest`` words with ``least`` occurrences.

    Texts are cut into pieces at punctuation and line ends, and these into words at
    spaces and tabs; A to Z count as a to z.  Phrases lie within a piece, and all
    their occurrences count, overlapping ones too.  The empty phrase has the
    number of all words of a language.  Null texts are empty, a null language is
    ``und``.
    """
    texts = _texts(docs, text, lang)
    words = _frequent_words(texts, least).checkpoint()
    total = words.where("phrase = ''").agg(F.sum("count")).first()[0] or 0
    single = words.where("phrase <> ''")
    found, last = [words.select("lang", "phrase", "count")], single
    ending = single.select(F.col("key").alias("next"), F.col("phrase").alias("word"))
    for length in range(2, longest + 1):
        # Fewer than WIDE phrases of a length can have so many occurrences.
        wide = [r["key"] for r in last.where(F.col("count") > max(least, total // WIDE)).select("key").collect()]
        longer = _longer(texts, length, _bit_map(last), np.array(wide, np.int64).view(np.uint64), least)
        last = (longer.join(last.select("lang", "phrase", F.col("key").alias("prefix")), "prefix").join(ending, "next")
                .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "count", "key").checkpoint())
        found.append(last.select("lang", "phrase", "count"))
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(phrases: DataFrame, covered: int = COVERED) -> DataFrame:
    """Phrases of two or more words with their ``score``, but for those that longer ones cover.

    ``phrases`` are frequent ones with their counts.  A phrase of count a, cut in two
    parts of counts l and r, scores 2,000,000 a / (l + r), rounded down; the
    cut with the lowest score counts, of equal ones the first.  A phrase goes if
    ``covered`` per cent of its occurrences lie within a single longer phrase.
    """
    words = phrases.where("phrase <> ''").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    long = words.where("size > 1")
    # A phrase two words longer covers no more than the one between them.
    covers = (long.where("size > 2").select("lang", "count", F.explode(F.array(
        _part(F.lit(1), F.col("size") - 1), _part(F.lit(2), F.col("size") - 1))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("count").alias("most")))
    kept = (long.join(covers, ["lang", "phrase"], "left")
            .where(F.expr(f"most is null or 100bd * most < {covered}bd * count")))
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "count", "cut", _part(F.lit(1), F.col("cut")).alias("one"),
        _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("two"))
    for part, name in (("one", "l"), ("two", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr(f"cast({SCALE}bd * count div (cast(l as decimal(20)) + r) as bigint)")
    return (cuts.groupBy("lang", "phrase", "count").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
            .select("lang", "phrase", "count", "least.score", "least.l", "least.r"))


def strongest(scored: DataFrame, number: int = REPORTED) -> DataFrame:
    """The ``number`` phrases of each language that score best, with their ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def collocation_job(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    phrases = frequent_phrases(spark.read.parquet(f"{root}/documents.parquet"))
    totals = phrases.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return strongest(collocations(phrases)).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "l", "r", "n", "score")
