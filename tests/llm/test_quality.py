"""The co-trained classifier on documents and labels made up for the test."""

import random

from tavola.llm.quality import drop_rejected, score_documents


def corpus(spark, n):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "re", "su") for b in ("na", "ko", "vi", "du", "pe", "so")]
    rows, labels = [], []
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(20, 120)))
        kind = rng.choice(["good", "good", "good", "junk", "toxic"])
        if kind == "junk":
            text = text.upper().replace(" ", " ### ")
        if kind == "toxic":  # stands for an insult
            text = text.replace(" ", " badword ", 2)
        rows.append((i, text, rng.choice(["en", None]), rng.choice("ab"), 1.0))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words double")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark, 1600)
    known = labels.where("doc_id < 1000").unionAll(spark.createDataFrame([(1, None, 0), (None, 1, 1)], labels.schema))
    odd = spark.createDataFrame([(None, None, None, None, None), (5000, "", "en", "a", 1.0), (5001, "x " * 200_000, "", "", 0.0)],
                                docs.schema)
    scored = score_documents(docs.unionAll(odd), known)
    assert scored.columns == [*docs.columns, "score", "accepted"] and scored.count() == 1603
    result = scored.join(labels.where("doc_id >= 1000"), "doc_id").collect()
    right = sum(r["accepted"] == (r["quality"] == 1 and r["toxic"] == 0) for r in result)
    assert right >= 0.95 * len(result)


def test_without_labels_all_stay(spark):
    docs, labels = corpus(spark, 10)
    assert drop_rejected(docs, labels.limit(0)).count() == 10
    assert drop_rejected(docs, labels.where("quality = 1 and toxic = 0")).columns == docs.columns
    assert drop_rejected(docs.limit(0), labels).count() == 0


def test_own_columns_named_like_results(spark):
    docs, labels = corpus(spark, 400)
    docs = docs.selectExpr("*", "doc_id label", "doc_id score", "doc_id accepted", "doc_id place")
    kept = drop_rejected(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() < 400 and kept.where("score <> doc_id").count() == 0
