"""Periodic runs against trying every period at every word."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import periodic_runs as pr
from keyflow.llm.text_blocks import mix


def _plain_runs(w):
    found = []
    for p in range(1, len(w) // 3 + 1):
        i = 0
        while i + p < len(w):
            if w[i] != w[i + p]:
                i += 1
                continue
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            run = w[i : j + p]
            if len(run) >= max(24, 3 * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.append((i, len(run), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _cycles(rng):
    """Stretches of few different words, each going round several times."""
    words = []
    for _ in range(rng.randint(1, 4)):
        cycle = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 20))]
        words += (cycle * rng.randint(1, 12))[: rng.randint(5, 120)]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_all_runs_are_found(seed):
    rng = random.Random(seed)
    rows = [_cycles(rng) for _ in range(60)]
    ids = [mix(np.array(r, dtype=np.uint64) + np.uint64(1)) for r in rows]
    of_row = np.cumsum([0] + [len(r) for r in rows])
    stretches = pr.close_repeats(np.concatenate(ids), of_row)
    for i, row in enumerate(rows):
        expected = _plain_runs(row)
        assert pr.find_runs(ids[i]) == expected
        mine = [(a - of_row[i], b - of_row[i]) for a, b in stretches if of_row[i] <= a < of_row[i + 1]]
        assert sorted(((a + s, n, p) for a, b in mine for s, n, p in pr.find_runs(ids[i][a:b])), key=lambda r: (r[0], r[2])) == expected


def test_documents(spark):
    cycle = " ".join(f"w{i}" for i in range(9))
    texts = [None, "", " \n", "plain  text\tof few words", f"Start {cycle} {cycle}\n{cycle} end", "x " * 30, "x " * 23, f"{cycle} " * 30_000, f"{cycle} " * 2]
    docs = spark.createDataFrame([(i, t, "runs") for i, t in enumerate(texts)] + [(4, texts[4], "runs"), (None, "a", "")], "doc_id long, text string, runs string")
    rows = pr.text_runs(docs).collect()
    runs = [[tuple(x) for x in r["runs"]] for r in rows]
    assert runs[:9] == [[], [], [], [], [(1, 27, 9)], [(0, 30, 1)], [], [(0, 270_000, 9)], []]
    assert [r["collapsed"] for r in rows[:9]] == ["", "", "", "plain text of few words", f"Start {cycle} end", "x", ("x " * 23).strip(), cycle, f"{cycle} {cycle}"]
    assert rows[9] == rows[4] and rows[10]["doc_id"] is None
    assert pr.text_runs(docs.limit(0)).collect() == []


def test_digests(spark):
    ties = "a " * 30 + "b " + "c " * 30  # two runs of equal exponent: the first one counts
    docs = spark.createDataFrame([(1, ties), (2, None)], "doc_id long, text string")
    one, none = pr.run_digests(docs).orderBy("doc_id").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(one) == (1, 2, 0, 30, 1, 30_000, digest("0,30,1\n31,30,1\n"), digest("a b c"))
    assert tuple(none) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_a_long_text_in_pieces_gives_the_same(monkeypatch):
    rng = random.Random(9)
    text = " ".join(f"w{c}" for _ in range(40) for c in _cycles(rng))
    whole = [r for parts in pr._whole_texts(pa.array([text])) for r in pr._collapse(parts)]
    small = pr.pieces
    monkeypatch.setattr(pr, "pieces", lambda column, word_bytes: small(column, word_bytes, 500))
    cut = [r for parts in pr._whole_texts(pa.array([text])) for r in pr._collapse(parts)]
    assert cut == whole and len(whole[0][0]) > 5
