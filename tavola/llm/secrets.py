"""Finding and redacting secrets in documents.

Two sources of findings are combined:

* fixed rules: ``assign`` (a password, token or key assigned a value),
  ``access`` (cloud access key ids) and ``hex`` (long hexadecimal strings);
* ``random``: strings of 20 or more characters that a character Markov model of
  random strings explains far better than one of ordinary words, by the
  logarithm of their likelihood ratio.

Everything runs as Spark SQL expressions.  A span is (start, end) in code
points, end exclusive.  Null text counts as empty and has no spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds of findings in reporting order, with the pattern of each fixed rule and
# the least length of its value.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ASSIGN_VALUE_LENGTH = 12
# A whole run of token characters, not part of a longer word in any alphabet.
TOKEN = r"(?<![\p{L}\p{N}_=+-])[A-Za-z0-9_=+-]{20,}+(?!\p{L})"
# The same with slashes, as base 64 has them, but also paths and urls.
SLASHED = r"(?<![\p{L}\p{N}_=+/-])(?=[A-Za-z0-9_=+-]*/)[A-Za-z0-9_=+/-]{20,}+(?!\p{L})"
# Addresses, and paths of lower-case names.
ADDRESS = r"https?://[A-Za-z0-9._/-]+|(?<![A-Za-z0-9_=+/-])/?[a-z_-]+(?:/[a-z_-]+)++(?![A-Za-z0-9=+])"
WORD = r"(?<![\p{L}\p{N}])[A-Za-z]{12,}+(?![\p{L}\p{N}])"

CODES = 128  # the models' alphabet: ASCII
SMOOTHING = 0.5
MIN_RATIO = 12.0  # nats a token must favour the random model by, about 160,000 to 1
RANDOM_SAMPLES = 3000
SPAN = "array<struct<start:int,rank:int,end:int>>"


def _located(text: Column, pattern: str, rank: int, found: Column) -> Column:
    """Spans of ``found``, all matches of ``pattern`` in ``text``, left to right.

    The text between matches comes from splitting at the same pattern, so each
    start is the length of everything before it.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    sizes = F.transform(found, F.char_length)
    steps = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"))
    state = F.aggregate(
        F.slice(steps, 1, F.size(found)),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + x["gap"]).alias("start"), F.lit(rank).alias("rank"),
                (acc["at"] + x["gap"] + x["size"]).alias("end")))).alias("spans")))
    return F.when(F.size(found) > 0, state["spans"]).otherwise(F.array().cast(SPAN))


def rule_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``rule_spans``: the fixed rules' findings, per kind leftmost
    and not overlapping; an assignment of a short value is passed over whole."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({
        "_assign": F.regexp_extract_all(body, F.lit(ASSIGN), F.lit(0)),
        "_access": F.regexp_extract_all(body, F.lit(ACCESS), F.lit(0)),
        "_hex": F.regexp_extract_all(body, F.lit(HEX), F.lit(0)),
    })
    values = F.regexp_extract_all(body, F.lit(ASSIGN), F.lit(2))
    assigned = F.filter(
        F.arrays_zip(_located(body, ASSIGN, 0, F.col("_assign")).alias("span"), values.alias("value")),
        lambda x: F.char_length(x["value"]) >= ASSIGN_VALUE_LENGTH)
    spans = F.array_sort(F.concat(
        F.when(F.size("_assign") > 0, F.transform(assigned, lambda x: x["span"]))
         .otherwise(F.array().cast(SPAN)),
        _located(body, ACCESS, 1, F.col("_access")),
        _located(body, HEX, 2, F.col("_hex"))))
    return found.withColumn("rule_spans", spans).drop("_assign", "_access", "_hex")


def _pairs(value: Column) -> Column:
    """Neighbouring characters of a string as numbers in 0 .. CODES² - 1."""
    return F.transform(
        F.sequence(F.lit(1), F.char_length(value) - 1),
        lambda i: F.ascii(F.substring(value, i, F.lit(1))) * CODES
        + F.ascii(F.substring(value, i + 1, F.lit(1))))


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random against ordinary.

    ``samples`` has ``value``, an ASCII string, and ``secret``, its label;
    others and nulls are passed over.  Pair counts are smoothed, so a class
    without samples is uniform.  The result has CODES² entries whatever the
    samples' size.
    """
    usable = samples.where(F.col("value").rlike(r"^[\x00-\x7F]{2,}$") & F.col("secret").isNotNull())
    counts = (usable.select("secret", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("pair").agg(F.count_if("secret").alias("random"),
                                   F.count_if(~F.col("secret")).alias("ordinary")))
    pairs = {r["pair"]: (r["random"], r["ordinary"]) for r in counts.collect()}
    ratios = []
    for first in range(CODES):
        row = [pairs.get(first * CODES + second, (0, 0)) for second in range(CODES)]
        totals = [sum(c[k] for c in row) + SMOOTHING * CODES for k in (0, 1)]
        ratios += [math.log((a + SMOOTHING) / totals[0]) - math.log((b + SMOOTHING) / totals[1])
                   for a, b in row]
    return ratios


def _numbered(one: Column, two: Column) -> Column:
    """An ordinary string that holds digits, made from two words: a name with a number or date, a UUID,
    a long number, an account number or a gene sequence, as the words' hash decides."""
    code = F.md5(F.concat(one, two).cast("binary"))
    digits = F.translate(code, "abcdef", "836150")
    uuid = F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    bank = F.translate(F.substring(code, 20, 6), "0123456789abcdef", "BNWKRCLOYDGHSATE")
    pick = F.pmod(F.crc32(two.cast("binary")), F.lit(64))
    return (F.when(pick < 8, F.concat(F.lower(one), F.initcap(two), F.substring(digits, 1, 4)))
            .when(pick < 16, F.concat(one, F.lit("_"), F.substring(digits, 1, 2), F.lit("_"), two, F.lit("---20"), F.substring(digits, 3, 2),
                                     F.lit("-0"), F.substring(digits, 5, 1), F.lit("-1"), F.substring(digits, 6, 1)))
            .when(pick < 30, uuid)
            .when(pick < 31, F.upper(uuid))  # few, as keys in capital hexadecimal look much the same but for the dashes
            .when(pick < 40, digits)
            .when(pick < 56, F.concat(F.substring(bank, 1, 2), F.substring(digits, 1, 2), F.substring(bank, 3, 4), F.substring(digits, 3, 14)))
            .otherwise(F.translate(code, "0123456789abcdef", "ACGTACGTACGTACGT")))


def corpus_samples(docs: DataFrame, text: str = "text",
                   random_samples: int = RANDOM_SAMPLES) -> DataFrame:
    """Labelled strings for the models.

    Ordinary ones are every long word of the corpus, the identifiers and urls that
    programmers would make of it and the next one (``oneTwo``, ``one_two``, ``one__two``, ``https://one/two/``),
    such strings with digits as ordinary texts have (``_numbered``), and the corpus's own urls and paths.  The double underscore also keeps blanks of forms from looking random.
    Random ones are digests written in the usual ways (hexadecimal, base 64).
    """
    long_words = docs.select(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)).alias("words"),
                             F.regexp_extract_all(F.col(text), F.lit(ADDRESS), F.lit(0)).alias("addresses"))
    names = F.zip_with(
        "words", F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))),
        lambda one, two: F.array(one, F.concat(F.lower(one), F.initcap(two)), F.concat(one, F.lit("_"), two),
                                  F.concat(one, F.lit("__"), two), _numbered(one, two),
                                  F.concat(F.lit("https://"), one, F.lit("/"), two, F.lit("/"))))
    words = (long_words.select(F.explode(F.concat(F.flatten(names), "addresses")).alias("value"), F.lit(False).alias("secret"))
             .where(F.col("value").isNotNull()))
    digest = F.sha2(F.col("id").cast("string"), 256)
    written = F.array(digest, F.upper(digest),
                      F.base64(F.unhex(digest)),
                      F.translate(F.base64(F.unhex(digest)), "/", "_"),
                      F.translate(F.base64(F.unhex(digest)), "+/=", "xYz"))
    digests = docs.sparkSession.range(random_samples).select(
        F.explode(written).alias("value"), F.lit(True).alias("secret"))
    return words.unionAll(digests)


def _overlap(one: Column, two: Column) -> Column:
    return (one["start"] < two["end"]) & (two["start"] < one["end"])


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text",
                 min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with ``rule_spans`` and ``spans``, arrays of (start, rank, end).

    ``rank`` is the place in ``KINDS``; ``spans`` adds to the rules' findings the
    tokens whose log-likelihood ratio is at least ``min_ratio`` and that
    overlap none of them.  A run with slashes is one token, unless all but a
    part of it is surely ordinary, as a path before a secret is.  Spans are in order of start, then kind.  Columns of
    these names in ``docs`` are replaced; its other columns and rows stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    model = F.from_json(F.lit("[" + ",".join(f"{r:.5f}" for r in ratios) + "]"), "array<double>")
    tokens = rule_spans(docs, text).withColumns({
        "_tokens": F.regexp_extract_all(body, F.lit(TOKEN), F.lit(0)),
        "_slashed": F.regexp_extract_all(body, F.lit(SLASHED), F.lit(0))})

    def ratio(token: Column) -> Column:
        return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(model, pair))

    def likely(pattern: str, found: str) -> Column:
        """Findings of a pattern that no rule covers, with their ratios."""
        scored = F.transform(
            F.filter(F.arrays_zip(_located(body, pattern, 3, F.col(found)).alias("span"), F.col(found).alias("token")),
                     lambda x: ~F.exists("rule_spans", lambda r: _overlap(r, x["span"]))),
            lambda x: F.struct(x["span"].alias("span"), ratio(x["token"]).alias("ratio")))
        return F.when(F.size(found) > 0, F.filter(scored, lambda x: x["ratio"] >= min_ratio)).otherwise(
            F.array().cast(f"array<struct<span:{SPAN[6:-1]},ratio:double>>"))

    scored = tokens.withColumns({"_one": likely(TOKEN, "_tokens"), "_two": likely(SLASHED, "_slashed")})
    # A run with slashes gives way to a token in it if the rest is surely ordinary, and otherwise replaces all of them.
    runs = F.filter("_two", lambda x: ~F.exists(
        "_one", lambda y: _overlap(x["span"], y["span"]) & (y["ratio"] > x["ratio"] + min_ratio)))
    chosen = scored.withColumn("_two", runs)
    added = F.concat(F.filter("_one", lambda x: ~F.exists("_two", lambda y: _overlap(x["span"], y["span"]))), "_two")
    return chosen.withColumn(
        "spans", F.when(F.size("_one") + F.size("_two") > 0, F.array_sort(F.concat(
            "rule_spans", F.transform(added, lambda x: x["span"])))).otherwise(F.col("rule_spans"))
    ).drop("_tokens", "_slashed", "_one", "_two")


def redact(docs: DataFrame, ratios: list[float], mark: str = "[secret]", text: str = "text") -> DataFrame:
    """``docs`` with every found secret in ``text`` replaced by ``mark``.

    Overlapping findings are replaced once.  Documents without findings, null
    texts included, stay as they are.
    """
    found = find_secrets(docs.withColumn("_whole", F.col(text)), ratios, text)
    whole = F.col("_whole")
    result = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"],
                   F.concat(acc["text"], F.substring(whole, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))
            .otherwise(acc["text"]).alias("text")),
        lambda acc: F.concat(acc["text"], F.substring(whole, acc["at"] + 1, F.char_length(whole))))
    return found.withColumn(text, F.when(F.size("spans") > 0, result).otherwise(whole)).select(*docs.columns)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """One row per document: findings per rule, a digest of them, and all spans."""
    def of(rank: int) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s["rank"] == rank)).cast("long")

    return find_secrets(docs.select("doc_id", "text"), ratios).select(
        "doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
        F.sha2(_listed(F.col("rule_spans")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with models trained on the corpus's own words."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return secret_report(docs, likelihood_ratios(corpus_samples(docs)))
