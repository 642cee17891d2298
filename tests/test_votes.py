from helpers import log_df
from keyflow.plans import votes


def changelog(spark, lines, allow=True):
    log = log_df(spark, lines)
    v = votes.valid_votes(log) if allow else votes.parsed_votes(log)
    out = votes.colour_changelog(v).orderBy("offset", "step").collect()
    return [(r.colour, r["count"]) for r in out]


# voters and their votes are made up for the tests
SWITCH = ["v1,red", "v2,red", "V1,GREEN", "v3,blue", "v2,blue"]


def test_single_vote(spark):
    assert changelog(spark, ["v9,blue"]) == [("blue", 1)]


def test_no_separator(spark):
    assert changelog(spark, ["v9 blue"]) == []


def test_changed_votes_retract(spark):
    assert changelog(spark, SWITCH) == [("red", 1), ("red", 2), ("red", 1), ("green", 1), ("blue", 1), ("red", 0), ("blue", 2)]


def test_same_vote_twice(spark):
    assert changelog(spark, ["ann,red", "ann,red"]) == [("red", 1), ("red", 0), ("red", 1)]


def test_invalid_colour_keeps_earlier_vote(spark):
    assert changelog(spark, ["ann,red", "ann,black", "bob, blue", "cy,blue,x", ",green"]) == [
        ("red", 1), ("blue", 1), ("green", 1)
    ]


def test_snapshot_keeps_zero_rows(spark):
    got = {r.colour: r["count"] for r in votes.colour_counts(votes.valid_votes(log_df(spark, SWITCH))).collect()}
    assert got == {"red": 0, "green": 1, "blue": 2}


def test_fields_and_reasons(spark):
    # made-up vote lines, including deliberately invalid UTF-8
    lines = ["u,", ",", ",green", "a,b,c", "x;y", "Ann,RED", "a,,b", None, b"\xff,red", "bob,black"]
    log = log_df(spark, lines)
    fields = {r.offset: (r.user, r.colour) for r in votes.split_votes(log).collect()}
    assert fields[0] == ("u", None)
    assert fields[1] == ("", None)
    assert fields[2] == ("", "green")
    assert fields[3] == ("a", "b")
    assert fields[5] == ("ann", "red")
    assert fields[6] == ("a", "")
    reasons = {r.offset: r.reason for r in votes.vote_rejects(log).collect()}
    assert reasons == {
        0: "missing_colour", 1: "missing_colour", 3: "invalid_colour", 4: "no_comma",
        6: "invalid_colour", 7: "null_value", 8: "not_utf8", 9: "invalid_colour",
    }


def test_changelog_last_count_equals_snapshot_across_buckets(spark, monkeypatch):
    import random

    from keyflow.sources import logs

    monkeypatch.setattr(logs, "OFFSET_BUCKET_WIDTH", 3)
    rnd = random.Random(7)
    lines = [f"u{rnd.randint(0, 4)},{rnd.choice(['red', 'green', 'blue', 'pink'])}" for _ in range(80)]
    log = log_df(spark, lines)
    v = votes.parsed_votes(log)
    rows = votes.colour_changelog(v).orderBy("offset", "step").collect()
    current, counts, expected = {}, {}, []
    for off, line in enumerate(lines):
        user, colour = line.split(",")
        if user in current:
            old = current[user]
            counts[old] -= 1
            expected.append((off, 0, old, counts[old]))
        current[user] = colour
        counts[colour] = counts.get(colour, 0) + 1
        expected.append((off, 1, colour, counts[colour]))
    assert [(r.offset, r.step, r.colour, r["count"]) for r in rows] == expected
    snap = {r.colour: r["count"] for r in votes.colour_counts(v).collect()}
    assert snap == counts
