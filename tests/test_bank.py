import json

from pyspark.sql import functions as F

from helpers import log_df
from keyflow.plans import bank
from keyflow.sources.dumps import element_lines, rejected_files

# made-up transactions, one sequence covering padding, truncation, late rows and the epoch floor
SEQUENCE = [
    {"name": "Ann", "amount": 100, "date": "2018-05-02", "time": "9:05:01"},
    {"name": "Bob", "amount": 12.9, "date": "2018-05-01", "time": "23:59:59"},
    {"name": "Ann", "amount": -30, "date": "2018-04-30", "time": "10:00:00"},
    {"name": "ann", "amount": "7", "date": "1969-12-31", "time": "0:00:00"},
    {"name": "Bob", "amount": "$5", "date": "2018-05-03", "time": "10:05:01.25"},
    {"name": "Cy", "amount": 2147483647, "date": "2018-05-03", "time": "10:00:00"},
    {"name": "Cy", "amount": 1, "date": "2018-05-03", "time": "10:00:00"},
    {"name": "Dee", "date": "2018-05-03", "time": "10:00:00"},
    {"name": "Dee", "amount": 1, "date": "2018-05-03", "time": "9:05"},
]


def seq_log(spark):
    return log_df(spark, [json.dumps(x) for x in SEQUENCE])


def test_changelog_sequence(spark):
    out = bank.with_time_text(bank.balance_changelog(bank.transactions(seq_log(spark)))).orderBy("offset")
    got = [(r.name, r["count"], r.balance, r.time) for r in out.collect()]
    assert got == [
        ("Ann", 1, 100, "2018-05-02T09:05:01Z"),
        ("Bob", 1, 12, "2018-05-01T23:59:59Z"),
        ("Ann", 2, 70, "2018-05-02T09:05:01Z"),
        ("ann", 1, 7, "1970-01-01T00:00:00Z"),
        ("Bob", 2, 12, "2018-05-03T10:05:01.250Z"),
        ("Cy", 1, 2147483647, "2018-05-03T10:00:00Z"),
        ("Cy", 2, 2147483648, "2018-05-03T10:00:00Z"),
    ]


def test_reasons(spark):
    # made-up payloads, including deliberately invalid UTF-8 and broken JSON
    values = [json.dumps(x) for x in SEQUENCE] + [None, b"\xff{", "[1,2]", "nope", json.dumps({"amount": 1}),
                                                   json.dumps({"name": "a", "amount": 1, "date": "2025/03/01", "time": "1:00:00"}),
                                                   json.dumps({"name": "a", "amount": 1, "date": 5, "time": "1:00:00"}),
                                                   json.dumps({"name": "a", "amount": 1, "time": "1:00:00"}),
                                                   json.dumps({"name": "a", "amount": 1, "date": "2025-03-01"})]
    got = {r.offset: r.reason for r in bank.transaction_rejects(log_df(spark, values)).collect()}
    assert got == {7: "missing_amount", 8: "bad_instant", 9: "null_value", 10: "not_utf8", 11: "not_json_object",
                   12: "not_json_object", 13: "missing_name", 14: "bad_instant", 15: "bad_instant",
                   16: "missing_date", 17: "missing_time"}


def test_lenient_readers(spark):
    from keyflow.functions.json import json_as_long, json_as_text, member, parse_json_object

    docs = ['{"v": "x"}', '{"v": null}', '{"v": [1]}', '{"v": {"a": 1}}', '{"v": 12}', '{"v": true}', '{}',
            '{"v": -12.9}', '{"v": "12.9"}', '{"v": false}', '{"v": "$5"}', '{"v": 5000000000}']
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    v = member(parse_json_object(F.col("t")), "v")
    rows = df.select(json_as_text(v).alias("s"), json_as_long(v).alias("n")).collect()
    assert [r.s for r in rows] == ["x", "null", "", "", "12", "true", None, "-12.9", "12.9", "false", "$5", "5000000000"]
    assert [r.n for r in rows] == [0, 0, 0, 0, 12, 1, None, -12, 12, 0, 0, 5000000000]


def test_int32_wrap(spark):
    from keyflow.functions.ints import wrap_int32

    df = spark.createDataFrame([(2147483648,), (-2147483649,), (4294967296 * 3 + 5,), (-1,)], "n bigint")
    assert [r[0] for r in df.select(wrap_int32(F.col("n"))).collect()] == [-2147483648, 2147483647, 5, -1]


def test_format_independent_of_zone(spark):
    from keyflow.functions.time import format_instant

    df = spark.createDataFrame([("2018-05-03T10:05:01.250Z",), ("1969-12-31T23:59:59.999Z",)], "s string")
    ts = F.to_timestamp("s", "yyyy-MM-dd'T'HH:mm:ss.SSSX")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(format_instant(ts)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert got == ["2018-05-03T10:05:01.250Z", "1969-12-31T23:59:59.999Z"]


def test_dump_files(spark):
    # made-up download files: one with "][" inside a string, one cut short, one not arrays
    contents = [
        '[{"a":1},{"a":2}][{"a":3},{"a":4}]',
        '[{"s": "x ][ y, {z}"}]\n [] [{"b": 1.50}]',
        '[{"a":1}][{"a":',
        '{"a": 1}',
    ]
    df = spark.createDataFrame([(i, f"f{i}", c) for i, c in enumerate(contents)], "file_id long, file_name string, content string")
    lines = sorted((r.file_id, r.position, json.loads(r.line)) for r in element_lines(df).collect())
    assert [(f, p) for f, p, _ in lines] == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1)]
    assert lines[4][2] == {"s": "x ][ y, {z}"}
    assert lines[5][2] == {"b": 1.5}
    assert sorted(r.file_id for r in rejected_files(df).collect()) == [2, 3]


def test_numbers_keep_their_written_text(spark):
    from keyflow.functions.json import json_as_text, member, parse_json_object, raw_number

    docs = ['{"v": 1e3}', '{"v": 12.50}', '{"x": {"v": 9}, "v": -0.5E+2}', '{"x":{"v":1e3},"v":1000.0}', '{"v":1e3,"x":[{"v":1000}]}', '{"y":"}\\\\\\"{", "x":{"v":7},"v":7.0}', '{"v": "1e3"}', '{"v":7}']
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    v = member(parse_json_object(F.col("t")), "v")
    got = [r[0] for r in df.select(json_as_text(v, raw_number(F.col("t"), "v", v))).collect()]
    assert got == ["1e3", "12.50", "-0.5E+2", "1000.0", "1e3", "7.0", "1e3", "7"]


def test_fold_wraps_like_32_bit_integers(spark, tmp_dir):
    seq_log(spark).coalesce(1).write.parquet(f"{tmp_dir}/txn_log.parquet")
    rows = {r.offset: (r.name, r["count"], r.balance, r.time) for r in bank.fold_balances_int32(spark, tmp_dir).collect()}
    assert rows[5] == ("Cy", 1, 2147483647, "2018-05-03T10:00:00Z")
    assert rows[6] == ("Cy", 2, -2147483648, "2018-05-03T10:00:00Z")
    totals = {r.name: (r["count"], r.balance) for r in bank.balances_int32(spark, tmp_dir).collect()}
    assert totals["Cy"] == (2, -2147483648) and totals["Bob"] == (2, 12)


def test_amounts_are_truncated(spark):
    from keyflow.functions.json import json_as_long

    texts = ["0.9999999999", "-1.9999999999", '"2.99999999999"', '" 7 "', '"1e3"', "1e3", '"$5"', "true", "null", "[1]", "-0.5", "9223372036854775807",
             '".9999999999"', '"9.9999999999e-1"', '"12345e-3"', '"-.5e1"', '"0.00012e5"', '"92233720368547758070e-1"', '"1e19"', '"0e99"', '"."', '"e5"', '""', '"5."']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[1] for r in df.select("i", json_as_long(F.parse_json("t"))).orderBy("i").collect()]
    assert got == [0, -1, 2, 7, 1000, 1000, 0, 1, 0, 0, 0, 2**63 - 1, 0, 0, 12, -5, 12, 2**63 - 1, 0, 0, 0, 0, 0, 5]


def test_one_huge_amount_does_not_stop_the_others(spark):
    from datetime import datetime, timezone

    from keyflow.plans.bank import balances

    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    txns = spark.createDataFrame([("a", 2**63 - 1, at), ("a", 1, at), ("b", 3, at)], "name string, amount long, instant timestamp")
    assert {r["name"]: r["balance"] for r in balances(txns).collect()} == {"a": None, "b": 3}


def test_running_balances_return_from_beyond_64_bits(spark):
    from helpers import log_df

    amounts = [2**63 - 1, 1, -5, 4]
    log = log_df(spark, [json.dumps({"name": n, "amount": a, "date": "2025-01-01", "time": "1:00:00"}) for a in amounts for n in "ab"])
    rows = bank.balance_changelog(bank.transactions(log).where("name = 'a' or offset = 1")).orderBy("name", "offset").collect()
    assert [r["balance"] for r in rows] == [2**63 - 1, None, 2**63 - 5, 2**63 - 1, 2**63 - 1]


def test_dump_files_are_cut_at_depth_zero():
    from keyflow.sources.dumps import array_elements

    assert array_elements('[{"n": 1.50},\n"]["]  []\n[[1], 2]') == ['{"n": 1.50}', '"]["', "[1]", "2"]
    assert array_elements("") == [] and array_elements(" [ ] ") == []
    for bad in ("[[1] [2]]", "[1", "[1,]", "1", "[1] x", "[NaN]", "[,1]", None):
        assert array_elements(bad) is None
    assert len(array_elements("[1,2]" * 50_000)) == 100_000
