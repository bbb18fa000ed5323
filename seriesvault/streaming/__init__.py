"""Structured Streaming jobs over the delivery stream of observation rows.

Each job reads observations with ``readStream`` and writes every micro-batch
through ``foreachBatch`` into its own folder ``epoch=<id>``. A replayed
micro-batch (after a restart from the checkpoint) has the same id and
replaces its folder, and readers only take folders whose write completed,
so no row is applied or emitted twice.
"""
