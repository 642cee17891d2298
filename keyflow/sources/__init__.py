"""Sources and sinks: topic logs, text files, JSON dumps, Avro files and messages, REST envelopes."""
