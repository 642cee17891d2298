"""Texts that repeat one word or hold one huge string, as tables of zeros and
embedded images do. All texts and secrets are made up for the tests."""

import math
import random
import resource
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keyflow.llm import decontamination, secrets
from keyflow.llm.decontamination import Phrases


def test_entropy_matches_plain_counting(spark):
    rng = random.Random(1)
    strings = ["".join(rng.choice(secrets.ALPHABET[: rng.choice([1, 2, 5, 67])]) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    plain = lambda s: max((-sum(c / 20 * math.log2(c / 20) for c in Counter(s[i : i + 20]).values()) for i in range(len(s) - 19)), default=0.0)
    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.window_entropy(F.col("s")).alias("e")).collect()
    assert all(abs(r["e"] - plain(r["s"])) < 1e-9 for r in rows)


def test_an_embedded_image_is_one_secret(spark):
    rng = random.Random(2)
    image = "".join(rng.choices(secrets.ALPHABET, k=200_000))
    found = secrets.find_secrets(spark.createDataFrame([(1, f"img {image} end")], "doc_id long, text string")).first()
    assert [(s["kind"], s["start"], s["end"]) for s in found["spans"]] == [("entropy", 4, 200_004)]


def test_a_million_equal_words(spark):
    items = [("zeros", "0 " * 1000), ("other zeros", "1 " + "0 " * 500), ("grid", "0 1 " * 300), ("words", "some other text")]
    texts = ["0 " * 1_000_000, "0 " * 12, "x " + "0 " * 13 + "y", "0 1 " * 20, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_overlap(docs, benchmark).collect()}
    assert [found[i]["n_hit"] for i in range(5)] == [1_000_000, 0, 13, 40, 0]
    assert [found[i]["items"] for i in range(5)] == [["other zeros", "zeros"], [], ["other zeros", "zeros"], ["grid"], []]


def test_memory_of_a_repeated_word_is_bounded():
    """In this process, so that its peak can be read: a part of the index that is one word."""
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "key": [1], "text": ["0 " * 700_000]})
    (part,) = next(decontamination._invert(iter([batch]))).to_pylist()
    rng = np.random.default_rng(1)
    grids = [" ".join(map(str, rng.integers(0, 2, 400) * 0)) for _ in range(50)]
    phrases = Phrases.cut(pa.table({"item_id": [str(i) for i in range(50)], "text": grids}), 13)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = np.concatenate([decontamination._covered(phrases, *m) for m in decontamination._look_up(phrases, part, 2)])
    assert found.tolist() == [[0, 0, 0, 700_000]]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000  # kB
