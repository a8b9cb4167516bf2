"""Quality classifier for documents, co-trained on two views.

One view is the words of a text, the other its metadata: language, source, length
and layout.  Each view has a linear model.  In every round both judge all unlabelled
documents, and what one is sure of the other learns from.  In the end both are
calibrated and weighed together on labelled documents that neither has seen, and
every document is scored.

Either view turns a document into a set of numbered marks: hashed words, or steps of
layout statistics.  These sets are stored once for the rounds.  Only the fitting
itself works on a bounded number of documents, in one task; the models learn document
by document (FTRL-Proximal), so rare but telling marks count fully at once.

A document is acceptable if it is labelled as of good quality and not toxic.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.collocations import words_of
from tavola.sources.store import shared_root

# Most documents that a model is fitted to: labelled ones, and ones that the other view labelled.
LABELLED = 10_000
PSEUDO_LABELLED = 5_000
ROUNDS = 2
SURE = 0.98
HELD_OUT = 4  # one in so many labelled documents serves to weigh the views
ACCEPTED = 0.5
SEED = 3
AT_ONCE = 1_000  # documents whose marks a task finds at once

WORD_BITS = 17
MARKS = 1 << WORD_BITS
STEPS = 64  # steps of each layout statistic, and numbers for names
EPOCHS = 8
# Of FTRL-Proximal: alpha for words and for layout, beta and lambda 1.  Few words tell, but these tell much.
RATES, SMOOTH, SPARSE = (3.0, 0.3), 1.0, 8.0

UPPER, DIGIT, SYMBOL, LINE = (np.isin(np.arange(256), list(characters)).astype(np.uint8) for characters in (
    range(65, 91), range(48, 58), {*range(33, 127)} - {*range(48, 58), *range(65, 91), *range(97, 123)}, [10]))
FEATURES = "words array<int>, layout array<int>"


def _inputs(docs: DataFrame) -> list[Column]:
    """Text, which ends with a line break, and hashes of language and source; nulls count as empty."""
    names = [F.pmod(F.xxhash64(F.lit(c), F.coalesce(docs[c], F.lit(""))), F.lit(STEPS)).cast("int") for c in ("lang", "source")]
    return [F.concat(F.coalesce(docs["text"], F.lit("")), F.lit("\n")).cast("binary"), *names]


def _step(share: np.ndarray) -> np.ndarray:
    """Steps of shares from 0 to 1, finer towards 0."""
    return np.clip(3 * np.log2(share * 4096 + 1), 0, STEPS - 1).astype(np.int32)


def features(texts: pa.Array, lang: pa.Array, source: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """The marks of each text in both views."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    size = np.diff(offsets)
    number, marks = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
    for _, _, _, keys, _, row in words_of(texts, np.zeros(len(texts), np.uint64)):
        number += np.bincount(row, minlength=len(texts))
        marks.append(np.unique(row << WORD_BITS | (keys >> np.uint64(64 - WORD_BITS)).astype(np.int64)))
    marks = np.unique(np.concatenate(marks))  # a text may be read in several parts
    different = np.bincount(marks >> WORD_BITS, minlength=len(texts))
    words = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(different)]).astype(np.int32)),
                                     pa.array((marks & (MARKS - 1)).astype(np.int32)))
    shares = [np.add.reduceat(kind[data], offsets[:-1] - offsets[0], dtype=np.int64) / size for kind in (UPPER, DIGIT, SYMBOL, LINE)]
    many = np.maximum(number, 1)
    layout = [*map(_step, shares), _step(1 - different / many), _step(np.minimum(size / many / 64, 1)),
              np.minimum(3 * np.log2(size), STEPS - 1).astype(np.int32), lang.to_numpy(), source.to_numpy()]
    layout = np.stack([column + STEPS * i for i, column in enumerate(layout)], axis=1).astype(np.int32)
    return words, pa.FixedSizeListArray.from_arrays(pa.array(layout.ravel()), layout.shape[1]).cast(pa.list_(pa.int32()))


def odds(marks: pa.ListArray, model: np.ndarray) -> np.ndarray:
    """Log-odds of each document by one view; the model's last entry counts always."""
    if not len(marks):
        return np.zeros(0)
    sums = np.concatenate([[0.0], np.cumsum(model[marks.flatten().to_numpy()])])
    ends = np.cumsum(marks.value_lengths().to_numpy())
    return sums[ends] - sums[np.concatenate([[0], ends[:-1]])] + model[-1]


def learn(documents: list[np.ndarray], labels: np.ndarray, values: np.ndarray, rate: float) -> np.ndarray:
    """Weights of marks, times their ``values``, learnt from documents in a random order."""
    push, seen = np.zeros(len(values)), np.zeros(len(values))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = push[at]
        return -np.sign(z) * np.maximum(np.abs(z) - SPARSE, 0) * rate / (SMOOTH + np.sqrt(seen[at]))

    order = np.random.default_rng(SEED)
    always = len(values) - 1
    for _ in range(EPOCHS):
        for i in order.permutation(len(documents)):
            at = np.append(documents[i], always)
            now, value = weights(at), values[at]
            error = 1 / (1 + np.exp(-np.clip(now @ value, -30, 30))) - labels[i]
            step = error * value
            push[at] += step - (np.sqrt(seen[at] + step * step) - np.sqrt(seen[at])) / rate * now
            seen[at] += step * step
    return weights(slice(None)) * values


def _fitted(lesson: DataFrame, view: str, values: np.ndarray, rate: float) -> np.ndarray:
    """A view's model, fitted in one task to a bounded number of rows with ``label``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, labels = [], []
        for batch in batches:
            documents += [marks.values.to_numpy() for marks in batch[view]]
            labels += batch["label"].to_pylist()
        yield pa.RecordBatch.from_pydict({"weight": learn(documents, np.array(labels), values, rate)})

    # Rows come in any order; sorted, the same ones always give the same model.
    rows = lesson.select(view, "label", "place").repartition(1).sortWithinPartitions("place", view)
    return rows.mapInArrow(run, "weight double").toArrow()["weight"].to_numpy()


def _judged(rows: DataFrame, models: list[np.ndarray]) -> DataFrame:
    """``rows`` with the log-odds of both views, ``by_words`` and ``by_layout``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, model in zip(("words", "layout"), models):
                batch = batch.append_column(f"by_{view}", pa.array(odds(batch[view], model)))
            yield batch

    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{given}, by_words double, by_layout double")


def _rarity(rows: DataFrame) -> np.ndarray:
    """The value of each word mark: near 1 for rare ones, 0 for those in all documents.  One number per mark is collected."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(MARKS, np.int64)
        documents = 0
        for batch in batches:
            counts += np.bincount(batch["words"].flatten().to_numpy(), minlength=MARKS)
            documents += batch.num_rows
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"mark": np.append(seen, MARKS), "count": np.append(counts[seen], documents)})

    found = rows.select("words").mapInArrow(run, "mark long, count long").groupBy("mark").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(MARKS + 1)
    counts[found["mark"].to_numpy()] = found["count"].to_numpy()
    total = counts[-1] + 1
    return np.append(np.log(total / (counts[:-1] + 1)) / np.log(total + 1), 1.0)


def _weighed(judged: DataFrame) -> np.ndarray:
    """Weights of both views' log-odds and a constant, by logistic regression on held-out documents."""
    rows = judged.select("by_words", "by_layout", "label").toArrow().to_pandas().sort_values(["by_words", "by_layout", "label"]).to_numpy()
    if len(set(rows[:, 2])) < 2:
        return np.array([0.5, 0.5, 0.0])
    inputs, labels = np.column_stack([np.clip(rows[:, :2], -30, 30), np.ones(len(rows))]), rows[:, 2]
    weights = np.zeros(3)
    for _ in range(30):  # Newton steps
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (labels - chance) - 0.1 * weights
        weights += np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(3), slope)
    return weights


def _at_most(rows: DataFrame, number: int) -> DataFrame:
    """About ``number`` rows of each label, chosen by ``place``, a number from 0 to 1."""
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, number / count).otherwise(share)
    return rows.where(F.col("place") < share)


def train(docs: DataFrame, labels: DataFrame, text_rows: int = LABELLED, pseudo_rows: int = PSEUDO_LABELLED,
          rounds: int = ROUNDS) -> Callable[[DataFrame], Column] | None:
    """Co-train on ``docs``; returns what makes the column of scores, from 0 to 1, of any documents.

    None if the labels to learn from are all alike or missing.
    """
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    marked = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .groupBy("doc_id").agg(F.min(good).cast("double").alias("label")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *features(part["text"], part["lang"], part["source"])],
                                                 ["doc_id", "words", "layout"])

    text, lang, source = _inputs(docs)
    rows = docs.select("doc_id", text.alias("text"), lang.alias("lang"), source.alias("source")).mapInArrow(run, f"doc_id long, {FEATURES}")
    path = f"{shared_root(docs.sparkSession)}/quality-{uuid.uuid4().hex}"
    place = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000)) / 1_000_000
    rows.withColumns({"place": place, "row": F.monotonically_increasing_id()}).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    # Only numbers of rows meet the labels; the features of the few chosen rows are fetched afterwards.
    labelled = stored.select("row", "doc_id", "place").join(marked, "doc_id").checkpoint()

    def chosen(rows: DataFrame, number: int) -> DataFrame:
        return stored.join(F.broadcast(_at_most(rows, number).select("row", "label")), "row").select("words", "layout", "place", "label")

    known = chosen(labelled.where(~held), text_rows // 2).checkpoint()
    if known.select("label").distinct().count() < 2:
        return None
    values = [_rarity(stored), np.ones(STEPS * 9 + 1)]
    lessons = [known, known]
    for turn in range(rounds + 1):
        models = [_fitted(*lesson) for lesson in zip(lessons, ("words", "layout"), values, RATES)]
        if turn < rounds:  # each learns from what the other is sure of
            limit = float(np.log(SURE / (1 - SURE)))
            judged = (_judged(stored, models).where(F.greatest(F.abs("by_words"), F.abs("by_layout")) >= limit)
                      .select("row", "place", "by_words", "by_layout").join(labelled.select("row"), "row", "left_anti").checkpoint())
            lessons = [known.unionByName(chosen(judged.where(F.abs(other) >= limit).withColumn(
                "label", (F.col(other) > 0).cast("double")), pseudo_rows // 2)) for other in ("by_layout", "by_words")]
    weights = _weighed(_judged(chosen(labelled.where(held), text_rows // 2).select("words", "layout", "label"), models))

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for at in range(0, len(text), AT_ONCE):
            marks = features(*(column.slice(at, AT_ONCE) for column in (text, lang, source)))
            one, two = (np.clip(odds(*view), -30, 30) for view in zip(marks, models))
            scores.append(1 / (1 + np.exp(-(one * weights[0] + two * weights[1] + weights[2]))))
        return pa.array(np.concatenate(scores))

    return lambda frame: score(*_inputs(frame))


def score_documents(docs: DataFrame, labels: DataFrame, **bounds: int) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``accepted``; columns of these names are replaced.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; rows with nulls are passed over.  ``bounds`` are
    those of ``train``.  Null texts and names count as empty.  Without labels of both kinds all documents are
    accepted with score 1.
    """
    scores = train(docs, labels, **bounds)
    scored = docs.withColumn("score", scores(docs) if scores else F.lit(1.0))
    return scored.withColumn("accepted", F.col("score") >= ACCEPTED)


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The acceptable documents of ``docs``."""
    scores = train(docs, labels)
    return docs.where(scores(docs) >= ACCEPTED) if scores else docs


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict of every document."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet")).select("doc_id", "score", "accepted")
