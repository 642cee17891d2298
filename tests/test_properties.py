"""Property tests: splitting rules against a model of Java's String.split,
and the Avro codec's round trip."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions.text import split_fields, tokenize_words
from avro_plain import decode_body, encode_body, parse_schema


def java_split(s, sep):
    """String.split(sep) with a literal one-character separator: trailing
    empty strings removed; an empty input gives one empty string."""
    if s == "":
        return [""]
    parts = re.split(re.escape(sep), s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet=" a\tBΣ,.", max_size=12), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_tokenize_matches_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r[0] for r in df.select(tokenize_words(F.col("line"))).collect()]
    assert got == [java_split(t, " ") for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_split_fields_matches_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), ",")).collect()]
    # an input made only of commas splits to [] in Java; both mean "no second field"
    want = [java_split(t, ",") or [""] for t in texts]
    assert got == want


SCHEMA = parse_schema(
    '{"type":"record","name":"r","fields":[{"name":"s","type":"string"},{"name":"i","type":"int"},'
    '{"name":"l","type":"long"},{"name":"d","type":"double"},{"name":"b","type":"boolean"},'
    '{"name":"o","type":["null","string"]},{"name":"a","type":{"type":"array","items":"long"}},'
    '{"name":"m","type":{"type":"map","values":"int"}}]}'
)

records = st.fixed_dictionaries({
    "s": st.text(max_size=20),
    "i": st.integers(-(2**31), 2**31 - 1),
    "l": st.integers(-(2**63), 2**63 - 1),
    "d": st.floats(allow_nan=False),
    "b": st.booleans(),
    "o": st.one_of(st.none(), st.text(max_size=5)),
    "a": st.lists(st.integers(-(2**63), 2**63 - 1), max_size=5),
    "m": st.dictionaries(st.text(max_size=4), st.integers(-(2**31), 2**31 - 1), max_size=4),
})


@settings(max_examples=300, deadline=None)
@given(records)
def test_avro_round_trip(rec):
    assert decode_body(SCHEMA, encode_body(SCHEMA, rec)) == rec
