"""Incremental jobs on Structured Streaming.

Streams read stored tables (or landing folders) as file streams; each micro-batch is handled in
``foreachBatch`` with writes that a replay of the same batch replaces rather than repeats, and
results are refreshed only for the partitions (dates, hours, id buckets) the batch touched.
Progress lives in the stream checkpoint under the cluster's ``spark.checkpoint.dir``, so a
stopped job resumes where it left off.
"""
