"""The language model against plain counting and on texts with a known pattern."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import language_model as lm
from keyflow.llm.text_blocks import SPACED_WORDS, pieces


def _texts(seed, n):
    """Made-up texts in two vocabularies whose words follow each other in a fixed order more often than not."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        side = rng.choice("ab")
        words, at = [], 0
        for _ in range(rng.randint(5, 60)):
            at = (at + 1) % 40 if rng.random() < 0.7 else rng.randrange(40)
            words.append(f"{side}{at}" if rng.random() < 0.97 else f"rare{rng.randrange(500)}")
        out.append(" ".join(words))
    return out


def _score(spark, train, texts, known_words=lm.KNOWN_WORDS):
    frame = spark.createDataFrame([(i, True, t, 1) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string, n int")
    model, words = lm.fit(spark.createDataFrame([(t,) for t in train], "text string"), known_words)
    return {r["doc_id"]: r for r in lm.score_texts(frame, model, words).collect()}, model


def _tokens(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w] + [None]


@pytest.mark.parametrize("known_words", [lm.KNOWN_WORDS, 60])
def test_base_score_matches_plain_counts(spark, known_words):
    train = _texts(1, 300) + [None, ""]
    texts = _texts(2, 40) + [None, "", "  \t ", "A1 a1 ÄÖ unseen unseen", "b3 " * 3000]
    got, _ = _score(spark, train, texts, known_words)
    counts = Counter(w for t in train for w in _tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = _tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert got[i]["base_score"] == pytest.approx(base, abs=1e-6)
        assert got[i]["score"] < 0


def test_context_makes_held_out_texts_likelier(spark):
    texts = _texts(4, 60)
    got, _ = _score(spark, _texts(3, 2000), texts)
    tokens = sum(r["n_tokens"] for r in got.values())
    assert sum(r["score"] - r["base_score"] for r in got.values()) / tokens > 0.5


def test_probabilities_of_a_context_add_up_to_one(spark):
    _, model = _score(spark, _texts(5, 300), ["a"])
    group = np.arange(1 + lm.WORD_CLASSES)
    sums = lm._probabilities(model.weights, lm._features(lm._context(group, np.full(len(group), 3), 2))).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-5)


def test_a_text_in_pieces_has_the_same_contexts():
    texts = _texts(6, 5) + [" ".join(_texts(7, 30))]
    ids = np.concatenate([lm.tokens_of(p).ids for p in pieces(pa.array(texts), SPACED_WORDS)])
    distinct, n = np.unique(ids, return_counts=True)
    vocabulary = lm.Vocabulary.of_commonest(distinct[np.argsort(-n, kind="stable")])
    results = []
    for size in (1 << 18, 50):
        contexts = lm.Contexts(vocabulary)
        parts = [contexts.of(lm.tokens_of(p)) for p in pieces(pa.array(texts), SPACED_WORDS, size)]
        results.append([np.concatenate(c) for c in zip(*parts)])
    assert all((a == b).all() for a, b in zip(*results))


def test_nothing_to_learn_from(spark):
    got, _ = _score(spark, [], ["some words", None])
    assert got[0]["n_known"] == got[1]["n_known"] == got[0]["train_tokens"] == 0
    assert got[0]["base_score"] == pytest.approx(0)
    assert _score(spark, ["a b"], [])[0] == {}
