from pyspark.sql import functions as F

from helpers import log_df
from keyflow.functions.text import tokenize_words
from keyflow.plans import words


def test_tokenize_rules(spark):
    cases = {
        "": [""],
        "  ": [],
        " a": ["", "a"],
        "a  b ": ["a", "", "b"],
        "a\tb\n": ["a\tb\n"],
        "A, b.": ["a,", "b."],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "line string")
    got = {r["line"]: r["t"] for r in df.select("line", tokenize_words(F.lower("line")).alias("t")).collect()}
    for line, expected in cases.items():
        assert got[line] == expected, line
    assert got[None] is None


def test_changelog_matches_word_count_app(spark):
    log = log_df(spark, ["testing Kafka Streams", "testing Kafka again"])
    out = words.word_changelog(log).orderBy("offset", "position")
    assert [(r.word, r["count"]) for r in out.collect()] == [
        ("testing", 1), ("kafka", 1), ("streams", 1), ("testing", 2), ("kafka", 2), ("again", 1)
    ]


def test_lowercase_one_update_per_occurrence(spark):
    log = log_df(spark, ["KAFKA kafka Kafka"])
    out = words.word_changelog(log).orderBy("position")
    assert [(r.word, r["count"]) for r in out.collect()] == [("kafka", 1), ("kafka", 2), ("kafka", 3)]


def test_counts_skip_null_and_invalid_utf8(spark):
    # made-up lines, including deliberately invalid UTF-8
    log = log_df(spark, ["a b", None, b"\xc3\x28 a", "", "   ", "b"])
    got = {r.word: r["count"] for r in words.count_words(log).collect()}
    assert got == {"a": 1, "b": 2, "": 1}


def test_changelog_across_many_buckets_equals_plain_window(spark):
    # occurrences one hour apart fall in different time buckets
    values = ["x y x", "y", "x", "z x"] * 5
    log = log_df(spark, values, step_seconds=3600)
    got = [(r.offset, r.position, r["count"]) for r in words.word_changelog(log).orderBy("offset", "position").collect()]
    seen = {}
    expected = []
    for off, line in enumerate(values):
        for pos, w in enumerate(line.split(" ")):
            seen[w] = seen.get(w, 0) + 1
            expected.append((off, pos, seen[w]))
    assert got == expected


def test_payload_roundtrip(spark):
    counts = spark.createDataFrame([("a", 1), ("ñ", 2**40), ("neg", -5)], "word string, count bigint")
    back = words.decode_counts(words.encode_counts(counts))
    rows = {r.word: (r["count"], bytes(r.value)) for r in back.collect()}
    assert rows["a"] == (1, (1).to_bytes(8, "big"))
    assert rows["ñ"][0] == 2**40
    assert rows["neg"] == (-5, (-5).to_bytes(8, "big", signed=True))


def test_hot_time_slice_is_split_and_counts_stay_exact(spark):
    from pyspark.sql import functions as F

    from keyflow.operators.running import BUCKET, running_totals, with_time_buckets

    # one word occurs 200 times within one minute, another rarely
    values = ["hot"] * 200 + ["cold"] * 5
    log = log_df(spark, values, step_seconds=0.2)
    occ = words.word_occurrences(log)
    bucketed = with_time_buckets(occ, ["word"], "timestamp", 60, max_rows=30)
    sizes = bucketed.groupBy("word", BUCKET).count().collect()
    hot_sizes = [r["count"] for r in sizes if r.word == "hot"]
    assert len(hot_sizes) >= 7 and max(hot_sizes) <= 60
    counted = running_totals(bucketed, ["word"], ["timestamp", "partition", "offset", "position"], BUCKET,
                             {"n": ("count", None)})
    got = sorted((r.offset, r.n) for r in counted.where(F.col("word") == "hot").collect())
    assert got == [(i, i + 1) for i in range(200)]
