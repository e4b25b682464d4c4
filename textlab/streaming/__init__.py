"""Structured Streaming jobs over arriving vote logs and export files.

Every job takes a streaming source folder, an output folder and a checkpoint folder,
both of which must be on storage every executor can reach. Progress and state live in
the checkpoint, so a stopped job restarts where it left off, and every sink is
exactly-once: file sinks through the checkpointed commit log, ``foreachBatch`` sinks by
writing each micro-batch attempt to a new folder under its batch id and reading the
store in a way that a repeated attempt cannot change (a minimum, or one row per key).
Nothing is ever deleted or overwritten.
"""
