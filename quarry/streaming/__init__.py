"""Structured Streaming jobs over arriving posts, coordinate lines and employee files.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where the last committed micro-batch ended.  Sinks are exactly-once:

* file sinks (append) use Spark's own commit log;
* `foreachBatch` sinks write each micro-batch into a partition named by its
  batch id, or merge by key, so a replayed micro-batch replaces what it wrote
  instead of adding to it.

Event-time windows are UTC-aligned.  Lateness is decided row by row from the
row's own ingested_at (late when it arrives more than the allowed delay after
its window's end), so results do not depend on how rows are cut into
micro-batches, and no watermark drops a row unseen.
"""
