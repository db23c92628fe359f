"""Incremental jobs on Structured Streaming.

Every stage is a checkpointed streaming query.  ``foreachBatch`` writes each
micro-batch into its own ``batch_id`` partition with dynamic partition
overwrite, so a batch replayed after a failure overwrites its own earlier
output and never duplicates rows.  Quality rules are counted on every batch
before anything is written.
"""
