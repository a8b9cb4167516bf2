"""Finding benchmark passages in training documents.

Words are runs of letters and digits with A-Z lower-cased; every character
beyond ASCII counts as a letter.  A benchmark item's windows are its runs of 13
consecutive words; an item of fewer words is one window.  A document word is
hit when it lies in an occurrence of any window.

All documents are scanned against a hash table of benchmark n-grams, a very large
benchmark's in parts.  To
keep the scan cheap, only every few words one half-window n-gram is looked up:
the spacing is such that each full window contains one of them whole.  Where
one is found, the windows around it are compared word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A document is contaminated if at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20
# Every task holds a part of the benchmark of about so many bytes; documents are scanned once for each part.
PART_BYTES = 128 << 20
ROW_BYTES = 100  # what a window takes besides its characters


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.filter(F.split(lowered, SEPARATORS), lambda w: w != ""), F.array().cast("array<string>"))


def _positions(first: Column, last: Column, step: int = 1) -> Column:
    """first, first + step, … up to last; empty if last lies before first."""
    return F.when(last >= first, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows: ``window``, its words joined by spaces, ``size``, the
    number of them, and ``items``, the ids of the benchmark items with it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    return (items.where(F.size("words") > 0)
            .select("item", size.alias("size"), F.explode(F.transform(
                _positions(F.lit(1), F.size("words") - size + 1),
                lambda i: F.array_join(F.slice("words", i, size), " "))).alias("window"))
            .groupBy("window", "size").agg(F.collect_set("item").alias("items")))


def _half(size: int) -> int:
    """Words of the n-gram looked up for windows of ``size`` words; looked up every
    ``size - half + 1`` words, one lies whole within each window."""
    return (size + 1) // 2


def _grams(words: Column, size: int, every: int) -> Column:
    """Half-window n-grams, hashed, at every so many words."""
    half = _half(size)
    return F.transform(
        _positions(F.lit(1), F.size(words) - half + 1, every),
        lambda i: F.struct(F.lit(size).alias("size"), i.alias("at"),
                           F.xxhash64(F.slice(words, i, F.lit(half))).alias("gram")))


def _overlaps(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Where any of ``windows`` occurs in ``docs`` (``row``, ``key``, ``words``).

    A row for every occurrence, with its ``span`` and the items ``found``, and one for every document,
    with ``n_words``.
    """
    # An entry at place 0 stands for the document itself, so that it stays without hits.
    itself = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("gram")))
    looked_up = F.concat(itself, *[_grams(F.col("words"), n, n - _half(n) + 1) for n in sizes])
    inner = F.concat(F.array().cast("array<struct<size:int,at:int,gram:bigint>>"), *[
        F.when(F.col("size") == n, _grams(F.split("window", " "), n, 1)).otherwise(F.array()) for n in sizes])
    known = (windows.select(F.explode(inner).alias("g"))
             .select(F.col("g.size").alias("known_size"), F.col("g.gram").alias("known_gram")).distinct())

    found = (docs.select("row", "key", "words", F.explode(looked_up).alias("g"))
             .join(F.broadcast(known), (F.col("g.gram") == F.col("known_gram"))
                   & (F.col("g.size") == F.col("known_size")), "left")
             .where((F.col("g.at") == 0) | F.col("known_gram").isNotNull()))

    # The windows around an n-gram that was found: those of its size that contain it.
    size, at = F.col("g.size"), F.col("g.at")
    half = F.floor((size + 1) / 2).cast("int")
    around = F.transform(
        _positions(F.greatest(F.lit(1), at + half - size), F.least(at, F.size("words") - size + 1)),
        lambda i: F.struct(i.alias("start"), F.array_join(F.slice("words", i, size), " ").alias("window")))
    none = F.array(F.struct(F.lit(0).alias("start"), F.lit(None).cast("string").alias("window")))
    checked = (found.select("row", "key", F.when(at == 0, F.size("words")).alias("n_words"), "g.size",
                            F.explode(F.when(at == 0, none).otherwise(around)).alias("w"))
               .join(F.broadcast(windows.select(F.col("window").alias("known_window"), F.col("items").alias("found"))),
                     F.col("w.window") == F.col("known_window"), "left")
               .where(F.col("n_words").isNotNull() | F.col("known_window").isNotNull()))
    start = F.col("w.start") - 1
    span = F.when(F.col("known_window").isNotNull(),
                  F.struct(start.alias("start"), (start + F.col("size")).alias("end")))
    return checked.select("row", "key", "n_words", span.alias("span"), "found")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                  window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the (start, end) word positions, end exclusive, of every
    benchmark window in the document, sorted; ``items`` the sorted ids, as
    strings, of the benchmark items they come from.  Repeated rows and repeated
    or null keys each keep their row; null texts have no words.  Null and
    wordless benchmark texts have no windows.  Of a benchmark larger than
    ``part_bytes``, every task holds one part at a time.
    """
    windows = benchmark_windows(benchmark, window)
    weight = F.octet_length("window") + F.octet_length(F.array_join("items", ",")) + ROW_BYTES
    sizes = {r["size"]: r["bytes"] for r in  # ``window`` rows at most
             windows.groupBy("size").agg(F.sum(weight).alias("bytes")).collect()}
    parts = max(1, -(-sum(sizes.values()) // part_bytes))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                       words_of(F.col(text)).alias("words"))
    if parts > 1:  # rows keep their numbers over all scans
        rows, windows = rows.checkpoint(), windows.checkpoint()
    part = F.pmod(F.xxhash64("window"), F.lit(parts))
    scans = [_overlaps(rows, windows.where(part == n) if parts > 1 else windows, sorted(sizes)) for n in range(parts)]
    return (reduce(DataFrame.unionAll, scans).groupBy("row").agg(
        F.max("key").alias(key), F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items")).drop("row"))


def hit_words(hits: Column) -> Column:
    """Number of words that lie in any of the sorted (start, end) spans."""
    return F.aggregate(
        hits, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda acc, h: F.struct(
            F.greatest(acc["end"], h["end"]).alias("end"),
            (acc["words"] + F.greatest(h["end"] - F.greatest(acc["end"], h["start"]), F.lit(0))).alias("words")),
        lambda acc: acc["words"])


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: words, hit words, benchmark items found, a digest of
    their ids, and whether the document counts as contaminated."""
    share = CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")
    return find_overlaps(docs, benchmark, text, key).select(
        key, "n_words", hit_words(F.col("hits")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & share)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the contaminated documents; the others stay untouched.

    Documents are told apart by key and text together, so null and repeated
    keys do not take others with them.
    """
    mark = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")), F.col(text))
    marked = docs.withColumn("_mark", mark)
    bad = contamination(marked, benchmark, text, "_mark").where("contaminated").select("_mark").distinct()
    return marked.join(bad, "_mark", "left_anti").select(*docs.columns)


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from the benchmark."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"),
                         spark.read.parquet(f"{root}/benchmark.parquet"))
