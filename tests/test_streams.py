import json
import random

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import log_df
from keyflow.plans import bank, streams, votes
from keyflow.sources.logs import write_log_segments
from keyflow.streaming.runner import log_stream


def replay(spark, log, tmp_dir, job, segments=4, by="timestamp", files=1, fail_after_batch=None):
    """Publish the log in two steps, running the job after each from the same
    checkpoint; a run that fails (the restart drill) is started again."""
    folder, work = f"{tmp_dir}/log", f"{tmp_dir}/work"
    result = None
    for leg, indices in enumerate((range(0, segments // 2), range(segments // 2, segments))):
        write_log_segments(log, folder, segments, by=by, indices=indices, files_per_segment=files)
        fail = fail_after_batch if leg == 0 else None
        try:
            result = job(log_stream(spark, folder, files), work, fail_after_batch=fail)
        except StreamingQueryException:
            result = job(log_stream(spark, folder, files), work)
    return result


def test_colour_stream_equals_batch(spark, tmp_dir):
    rnd = random.Random(3)
    lines = [f"u{rnd.randint(0, 6)},{rnd.choice(['red', 'green', 'blue', 'black'])}" for _ in range(120)]
    log = log_df(spark, lines, topic="colour-votes")
    streamed = {r.colour: r["count"] for r in replay(spark, log, tmp_dir, streams.favourite_colour_stream,
                                                         by="offset", files=2).collect()}
    batch = {r.colour: r["count"] for r in votes.colour_counts(votes.valid_votes(log)).collect()}
    assert streamed == batch


def test_record_changelog_stream_with_failure_equals_batch(spark, tmp_dir):
    rnd = random.Random(5)
    values = [json.dumps({"name": rnd.choice(["a", "b", "c"]), "amount": rnd.randint(-50, 50),
                          "date": "2025-03-01", "time": f"{rnd.randint(0, 23)}:00:00"}) for _ in range(90)]
    log = log_df(spark, values, topic="bank-transactions", step_seconds=600)
    streamed = replay(spark, log, tmp_dir, streams.balance_record_stream, fail_after_batch=1)
    rows = sorted((r.offset, r.name, r["count"], r.balance, r.time) for r in streamed.collect())
    expected = sorted(
        (r.offset, r.name, r["count"], r.balance, r.time)
        for r in bank.with_time_text(bank.balance_changelog(bank.transactions(log))).collect()
    )
    assert rows == expected


def test_balance_stream_restart_equals_batch(spark, tmp_dir):
    values = [json.dumps({"name": n, "amount": i, "date": "2025-03-02", "time": "9:00:00"})
              for i, n in enumerate(["x", "y", "x", "z"] * 15)]
    log = log_df(spark, values, topic="bank-transactions", step_seconds=300)
    out = replay(spark, log, tmp_dir, streams.bank_balance_stream, files=2, fail_after_batch=1)
    got = {r.name: (r["count"], r.balance, r.time) for r in out.collect()}
    want = {r.name: (r["count"], r.balance, r.time)
            for r in bank.with_time_text(bank.balances(bank.transactions(log))).collect()}
    assert got == want


def test_word_count_stream_equals_batch(spark, tmp_dir):
    from keyflow.plans import words

    rnd = random.Random(9)
    lines = [" ".join(rnd.choice(["Kafka", "kafka", "stream", "", "Σα"]) for _ in range(rnd.randint(0, 6)))
             for _ in range(80)]
    log = log_df(spark, lines, topic="text-lines", step_seconds=700)
    got = {r.word: r["count"] for r in replay(spark, log, tmp_dir, streams.word_count_stream, files=2).collect()}
    assert got == {r.word: r["count"] for r in words.count_words(log).collect()}


def test_sink_keeps_one_attempt_per_batch(spark, tmp_dir):
    from keyflow.streaming.sinks import batch_writer, read_batches

    write = batch_writer(f"{tmp_dir}/sink")
    df = spark.range(3)
    write(df, 0)
    write(df, 1)
    write(df, 1)  # a replayed batch writes a second attempt
    rows = read_batches(spark, f"{tmp_dir}/sink").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in rows} == {0: 3, 1: 3}


def test_stream_source_delivers_every_record_once(spark, tmp_dir):
    from collections import Counter

    values = [None if i % 7 == 0 else f"v{i}" for i in range(50)]
    log = log_df(spark, values, topic="bank-transactions", step_seconds=400)
    out = replay(spark, log, tmp_dir, streams.stream_source, files=2)
    got = Counter((r.partition, r.offset, r.value) for r in out.collect())
    want = Counter((r.partition, r.offset, r.value) for r in log.collect())
    assert got == want


def test_aggregating_streams_equal_batch_over_several_cuts(spark, tmp_dir):
    rnd = random.Random(11)
    values = [json.dumps({"name": rnd.choice("pqr"), "amount": rnd.randint(-9, 9), "date": "2025-03-04",
                          "time": f"{rnd.randint(0, 23)}:30:00"}) for _ in range(60)]
    log = log_df(spark, values, topic="bank-transactions", step_seconds=500).withColumn("key", F.substring("value", 11, 1))
    votes_log = log_df(spark, [f"v{rnd.randint(0, 5)},{rnd.choice(['teal', 'red', 'TEAL'])}" for _ in range(60)], topic="colour-votes")
    same = lambda a, b: sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for segments in (2, 5):
        run = lambda log, job, by="timestamp": replay(spark, log, f"{tmp_dir}/{job.__name__}-{segments}", job, segments, by)
        assert same(run(log, streams.key_count_stream), log.groupBy("key").count())
        assert same(run(log, streams.aggregate_stream), bank.balances(bank.transactions(log)).select("name", "count", "balance", "time"))
        assert same(run(votes_log, streams.colour_text_stream, "offset"), votes.colour_counts(votes.parsed_votes(votes_log)).select("colour", "count"))


def test_colour_changes_do_not_depend_on_batch_cuts(spark, tmp_dir):
    rnd = random.Random(21)
    lines = [f"u{min(rnd.randint(0, 9), 4)},{rnd.choice(['red', 'green', 'BLUE', 'black', ''])}" for _ in range(150)]
    log = log_df(spark, lines, topic="colour-votes")
    want = sorted(map(tuple, votes.colour_changelog(votes.valid_votes(log)).collect()))
    for segments, fail in ((2, None), (7, 1)):
        out = replay(spark, log, f"{tmp_dir}/{segments}", streams.favourite_colour_changes, segments, "offset", 2, fail)
        assert sorted(map(tuple, out.collect())) == want


def test_live_balances_keep_the_order_of_each_partition(spark, tmp_dir):
    rnd = random.Random(22)
    parts = []
    for p in range(3):  # append times of a partition may step back
        values = [json.dumps({"name": rnd.choice("ab"), "amount": rnd.randint(-50, 50), "date": "2025-03-01",
                              "time": f"{rnd.randint(0, 23)}:00:00"}) for _ in range(40)]
        parts.append(log_df(spark, values, partition=p, step_seconds=rnd.choice([-60, 60])))
    log = parts[0].union(parts[1]).union(parts[2])
    rows = replay(spark, log, tmp_dir, streams.live_balance_stream, 5, "offset", 2, fail_after_batch=1).collect()
    amounts = {(r.partition, r.offset): r.amount for r in bank.transactions(log).collect()}
    assert len(rows) == len(amounts) == 120
    for name in "ab":
        mine = sorted((r for r in rows if r.name == name), key=lambda r: r["count"])
        assert [r["count"] for r in mine] == list(range(1, len(mine) + 1))
        balance, last, time = 0, {}, ""
        for r in mine:
            balance += amounts[r.partition, r.offset]
            assert r.balance == balance and r.offset > last.get(r.partition, -1) and r.time >= time
            last[r.partition], time = r.offset, r.time


def test_replayed_segments_number_every_record(spark, tmp_dir):
    from keyflow.plans.replays import difference, replay_segments

    log = log_df(spark, [None, "a", "a"] * 30, start_offset=5).union(log_df(spark, ["b"] * 20, partition=1, key="k"))
    log = log.withColumn("offset", F.col("offset") * 3)
    rows = replay_segments(log, tmp_dir).collect()
    assert sorted((r.partition, r.offset, r.arrival) for r in rows) == [(0, 3 * (5 + i), i + 1) for i in range(90)] + [(1, 3 * i, i + 1) for i in range(20)]
    assert difference(log, log.orderBy("value")) == 0
    assert difference(log, log.limit(100)) == 10


def test_totals_merge_and_replace_attempts(spark, tmp_dir):
    from keyflow.streaming.totals import BatchTotals

    totals = BatchTotals(tmp_dir, ["k"], {"n": F.sum, "top": F.max}, merge_every=3)
    rows = lambda n, top: spark.createDataFrame([("a", n, top), (f"b{n}", 1, None)], "k string, n long, top long")
    assert totals.before(0, rows(1, 1)).collect() == []
    for batch in range(8):
        totals.add(batch, rows(100, 99))  # an attempt whose batch failed and runs again
        totals.add(batch, rows(batch, -batch))
    got = {r.k: (r.n, r.top) for r in totals.before(8, rows(1, 1)).collect()}
    assert got["a"] == (28, 0) and got["b7"] == (1, None)
    assert {r.k: r.n for r in totals.before(5, rows(1, 1)).collect()}["a"] == 10
