"""keyflow: keyed event-log processing on Spark DataFrames and Structured Streaming.

The package turns raw topic dumps (key/value byte records with topic,
partition, offset and timestamp) into tables and changelogs: word counts,
latest-vote tallies with retractions, account balances, Avro files and
framed Avro messages, REST produce envelopes and consumer offsets.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pipelines it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
