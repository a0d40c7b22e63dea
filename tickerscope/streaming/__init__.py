"""Incremental jobs over landing folders (Structured Streaming).

Every job reads a landing folder as a file stream with a declared schema and
handles each micro-batch with ``foreachBatch``, writing the batch's rows into
a folder named after the batch id.  A batch that is replayed after a failure
overwrites its own folder, so the output is exactly-once; progress lives in
the query's checkpoint, so a restart picks up only files not yet processed.
Late rows are never dropped: no watermark is set, and the latest-reply rules
are applied when the result table is read.
The company-to-ticker snapshot is small and is brought up to date in each micro-batch instead.
"""
