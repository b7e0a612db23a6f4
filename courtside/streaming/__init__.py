"""Structured Streaming loads: raw deliveries arriving as streams into the keyed tables.

Every micro-batch is written with insert-if-absent appends or with writes
keyed by the batch id, so a batch that is replayed after a stop (Spark
replays the last uncommitted batch from its checkpoint) changes nothing
that was already written.
"""
