"""Auditing copies of a web archive with hash trees.

Every archive file is a tree: its leaves are the records' hashes, and each node
above hashes what lies in a range of offsets, in order.  Two replicas are
compared from the roots down, following only branches that differ, so a sound
archive costs one comparison, and a damaged record a few.

Ranges are fixed stretches of an archive.  A lost, added or shortened record moves
all later ones of its archive, so their branches differ as well; there, records
are matched by their hashes, so that a mere move isn't reported as damage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
LEAF_BYTES = 1 << 16  # offsets in one lowest range
FANOUT = 16
ARCHIVE_BYTES = 64 << 20


def warc_record(uri: Column, body: Column) -> Column:
    """A resource record; null columns count as empty."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(
        F.lit(VERSION + "WARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit(END), body)


def write_warc(records: DataFrame, path: str, record: str = "record") -> None:
    """Write records to the new folder ``path``, one WARC file for each partition."""
    records.select(record).write.option("lineSep", END).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(``archive``, ``offset``, ``record``) of uncompressed WARC files, read in parallel.

    Files are split at the line that begins a record, so a body that holds this
    line counts as two records.
    """
    raw = (spark.read.option("lineSep", VERSION).text(path)
           .select(F.col("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row"), F.col("value").cast("binary").alias("value"))
           .where(F.length("value") > 0))
    before = Window.partitionBy("archive").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("value") + len(VERSION)
    return raw.select("archive", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("offset"),
                      F.concat(F.lit(VERSION).cast("binary"), "value").alias("record"))


def hashed(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``length`` in bytes and ``digest`` instead of the record itself."""
    value = F.coalesce(F.col(record).cast("binary"), F.lit(b""))
    return records.withColumns({"length": F.length(value).cast("long"), "digest": F.sha2(value, 256)}).drop(record)


def lay_out(records: DataFrame, key: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """``records`` with the ``archive`` each belongs to and its ``offset`` there.

    Needs ``length``.  Records are dealt out by a hash of ``key`` to archives of
    about ``archive_bytes``, in the order of the key.
    """
    total = records.agg(F.sum(F.col("length") + len(END))).first()[0] or 0
    archives = -(-total // archive_bytes) or 1
    return with_offsets(records.withColumn("archive", F.pmod(F.xxhash64(key), F.lit(archives))), key)


def with_offsets(placed: DataFrame, key: str) -> DataFrame:
    """Records with the ``offset`` each has in its ``archive`` if they follow each other in the order of ``key``."""
    before = (Window.partitionBy("archive").orderBy(key, "digest", "length")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum(F.col("length") + len(END)).over(before), F.lit(0)))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes of ranges ``width`` times as wide, each hashing its children in order."""
    return (nodes.groupBy("archive", F.floor(F.col("place") / width).alias("place"))
            .agg(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "hash"))).alias("children"))
            .select("archive", "place", F.sha2(F.array_join(F.transform(
                "children", lambda c: F.concat_ws(":", c["at"], c["hash"])), ","), 256).alias("hash")))


def hash_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of the tree, lowest first: (``archive``, ``place``, ``hash``).

    ``leaves`` has ``archive``, ``offset``, ``length`` and ``digest``.  A node has at most
    ``FANOUT`` children, the lowest ones the records that begin in their range.
    """
    records = leaves.select("archive", F.col("offset").alias("place"),
                            F.concat_ws(":", "length", "digest").alias("hash"))
    tree = [_parents(records, LEAF_BYTES).checkpoint()]
    for _ in range(levels - 1):
        tree.append(_parents(tree[-1], FANOUT))
    return tree


def _different(one: DataFrame, two: DataFrame, on: list[str], value: str) -> DataFrame:
    """Keys whose value differs or that only one side has."""
    return (one.select(*on, F.col(value).alias("_one")).join(two.select(*on, F.col(value).alias("_two")), on, "full")
            .where(~F.col("_one").eqNullSafe(F.col("_two"))))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, one row for each.

    Both have ``archive``, ``offset``, ``length`` and ``digest``; rows with a null archive or
    offset can't be placed and are passed over.  ``state`` is ``altered``, ``missing`` or
    ``added``, seen from the original; ``offset`` is that in the original, for added ones that in
    the replica.  Records that only moved within their archive are sound.

    Between two sound records, damaged ones are paired in order, so where one was
    lost beside an altered one, either may be called the missing one.
    """
    original, replica = (r.where("archive is not null and offset is not null") for r in (original, replica))
    last = original.select("offset").unionAll(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, width = 1, LEAF_BYTES
    while width <= last:
        levels, width = levels + 1, width * FANOUT
    one, two = hash_tree(original, levels), hash_tree(replica, levels)
    suspects = _different(one[-1], two[-1], ["archive", "place"], "hash").select("archive", "place")
    for level in range(levels - 2, -1, -1):
        parent = F.floor(F.col("place") / FANOUT)
        below = [side[level].withColumn("parent", parent).join(
            suspects.withColumnRenamed("place", "parent"), ["archive", "parent"], "left_semi") for side in (one, two)]
        suspects = _different(*below, ["archive", "place"], "hash").select("archive", "place")
    suspects = suspects.checkpoint()
    # Sound ranges part the damaged stretches of an archive from each other.
    sound = (one[0].join(suspects.select("archive").distinct(), "archive", "left_semi")
             .join(suspects, ["archive", "place"], "left_anti").select("archive", "place", F.lit(1).alias("sound")))
    so_far = Window.partitionBy("archive").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    stretches = (suspects.withColumn("sound", F.lit(0)).unionByName(sound)
                 .withColumn("stretch", F.sum("sound").over(so_far)).where("sound = 0").drop("sound"))
    same = Window.partitionBy("archive", "length", "digest").orderBy("offset")
    inside = [side.select("archive", "offset", "length", "digest", F.floor(F.col("offset") / LEAF_BYTES).alias("place"))
              .join(stretches, ["archive", "place"]).withColumn("copy", F.row_number().over(same)).checkpoint()
              for side in (original, replica)]
    record = ["archive", "length", "digest", "copy"]
    kept = inside[0].select(record).join(inside[1].select(record), record).withColumn("kept", F.lit(True))

    def damaged(side: DataFrame) -> DataFrame:
        """Records without a match, by the matched one before them and their number after it."""
        earlier = (Window.partitionBy("archive", "stretch").orderBy("offset", "length", "digest")
                   .rowsBetween(Window.unboundedPreceding, 0))
        after = F.last(F.when(F.col("kept"), F.struct("length", "digest", "copy")), ignorenulls=True).over(earlier)
        turn = Window.partitionBy("archive", "stretch", "after").orderBy("offset", "length", "digest")
        return (side.join(kept, record, "left").withColumn("after", F.to_json(after)).where("kept is null")
                .select("archive", "stretch", F.coalesce("after", F.lit("")).alias("after"),
                        F.row_number().over(turn).alias("turn"), F.struct("offset", "length", "digest").alias("found")))

    pairs = _different(*map(damaged, inside), ["archive", "stretch", "after", "turn"], "found")
    return pairs.select(
        "archive", F.coalesce("_one.offset", "_two.offset").alias("offset"),
        F.when(F.col("_two").isNull(), "missing").when(F.col("_one").isNull(), "added").otherwise("altered").alias("state"),
        F.col("_one.length").alias("length"), F.col("_two.length").alias("replica_length"),
        F.col("_one.digest").alias("digest"), F.col("_two.digest").alias("replica_digest"))
