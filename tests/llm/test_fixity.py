"""The audit finds every damaged record and nothing else."""

from pyspark.sql import functions as F

from tavola.llm import fixity as X


def test_finds_planted_damage(spark):
    # Records made up for this test; some are damaged on purpose.
    pages = spark.range(4000).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://a.example/"), "id").alias("url"),
        F.repeat(F.concat(F.col("id").cast("string"), F.lit("é")), 60).alias("html"))
    record = X.warc_record(F.col("url"), F.col("html"))
    whole = X.lay_out(X.hashed(pages.select("page_id", record.alias("record"))), "page_id", 300_000)
    damaged = (whole.where("page_id != 77").withColumn(
        "digest", F.when(F.col("page_id").isin(5, 1999), F.lit("00")).otherwise(F.col("digest"))))
    damaged = damaged.unionByName(whole.where("page_id = 3").withColumn("offset", F.col("offset") + 1))
    found = {(r["archive"], r["offset"]): r["state"] for r in X.audit(whole, damaged).collect()}
    at = {r["page_id"]: (r["archive"], r["offset"]) for r in whole.where("page_id in (3, 5, 77, 1999)").collect()}
    assert found == {at[5]: "altered", at[1999]: "altered", at[77]: "missing", (at[3][0], at[3][1] + 1): "added"}
    assert X.audit(whole, whole).count() == 0
    assert X.audit(whole, whole.limit(0)).count() == 4000
    assert X.audit(whole.limit(0), whole.limit(0)).count() == 0


def test_moved_records_are_sound(spark):
    # Records made up for this test; one is lost, one shortened and one added on purpose.
    records = spark.range(3000).select(F.col("id").alias("page_id"), F.lit(900).cast("long").alias("length"),
                                       F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    whole = X.lay_out(records, "page_id", 1_000_000)
    changed = F.col("page_id") == 1500
    other = whole.where("page_id != 40").withColumns({
        "length": F.when(changed, F.lit(5)).otherwise(F.col("length")),
        "digest": F.when(changed, F.lit("00")).otherwise(F.col("digest"))}).drop("offset")
    new = whole.where("page_id = 900").withColumn("digest", F.lit("11")).drop("offset")
    replica = X.with_offsets(other.unionByName(new), "page_id")
    found = X.audit(whole, replica).select("archive", "offset", "state", "replica_digest").collect()
    at = {r["page_id"]: (r["archive"], r["offset"]) for r in whole.where("page_id in (40, 1500)").collect()}
    added = replica.where("digest = '11'").first()
    assert {tuple(r) for r in found} == {(*at[40], "missing", None), (*at[1500], "altered", "00"),
                                         (added["archive"], added["offset"], "added", "11")} and len(found) == 3


def test_warc_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/é", "<p>\r\n\r\nété"), (2, None, None), (3, "http://b.example/", "")]
    pages = spark.createDataFrame(rows, "id long, url string, html string").coalesce(1)
    records = pages.select(X.warc_record(F.col("url"), F.col("html")).alias("record"))
    X.write_warc(records, f"{tmp_path}/a")
    read = X.read_warc(spark, f"{tmp_path}/a").orderBy("offset").collect()
    written = [r["record"].encode() + b"\r\n\r\n" for r in records.collect()]
    assert [bytes(r["record"]) for r in read] == written
    assert [r["offset"] for r in read] == [0, len(written[0]), len(written[0]) + len(written[1])]
