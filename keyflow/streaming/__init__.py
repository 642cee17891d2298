"""Structured Streaming forms of the keyed operators.

Streams read a log folder that grows by whole segment files (or Spark's Kafka
source where the connector is deployed), keep per-key state in checkpointed
state stores, and write through an idempotent per-batch sink.
"""
