"""Streaming jobs: the order and delivery feeds read as streams of files.

Every job reads new ``<table>*.parquet`` files from a folder with the
table's declared schema, keeps its progress in a checkpoint folder, and
writes so that replaying a micro-batch after a failure leaves the same
result: either Spark's exactly-once file sink, or ``foreachBatch`` writes
that overwrite exactly the partitions the batch owns.
"""
