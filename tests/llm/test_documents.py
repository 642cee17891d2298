"""Document operators against plain versions, on rows built here. All texts,
secrets and insults are made up for the tests."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyflow.llm import decontamination, languages, licenses, near_duplicates, passages, quality, secrets, source_mix, toxicity
from keyflow.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, row string, key long, hash long, size long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, texts, langs=None, sources=None):
    """Documents with extra columns named as the operators name their own."""
    n = len(texts)
    rows = [(i, t, (langs or ["en"] * n)[i], (sources or ["a"] * n)[i], "r", 7, 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n):
    return " ".join(f"{'bcdfgklm'[(seed * 7 + i) % 8]}{'aeiou'[(seed + i * i) % 5]}{(seed * 31 + i * 17) % 97}" for i in range(n))


ODD = [None, "", " \n\t ", "x", "é", "!!!", "\n\n", "same text twice", "same text twice", words(3, 30000)]


def test_near_duplicates_match_all_pairs(spark):
    base = words(1, 60).split()
    texts = ODD + [" ".join(base)] + [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 60, 7)] + [" ".join(base[:40]), words(2, 60), "x"]
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(found[i : i + 4]) for i in range(max(len(found) - 3, 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(table(spark, texts), width=4).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["kept"] for i in range(len(texts))] == [g == i for i, g in enumerate(group)]


def test_one_row_of_each_group_stays(spark):
    base = words(1, 60)
    rows = [(2, base), (2, base), (2, base + " end"), (None, base), (None, words(2, 60)), (None, words(2, 60)), (5, ""), (5, ""), (6, ""), (7, words(3, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert sorted(k[0] or 0 for k in kept) == [0, 2, 5, 6, 7]


def test_large_clusters_are_compared_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", 200)
    base = words(5, 80).split()
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(40)]
    found = near_duplicates.group_near_duplicates(table(spark, texts))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_benchmark_overlap_matches_plain_search(spark):
    items = {1: words(8, 20), 2: "only four short words", 3: None, 4: "", 5: words(8, 20).upper()}
    inside = words(8, 20).split()
    texts = ODD + [words(4, 30) + " " + words(8, 20), " ".join(inside[:12]), "say Only-four short WORDS now", " ".join(inside[:6] + ["more"] + inside[6:])]
    phrases = {}
    for item, text in items.items():
        found = WORD.findall(lower(text))
        for i in range(max(len(found) - 12, 1) if found else 0):
            phrases.setdefault(tuple(found[i : i + 13]), set()).add(str(item))
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    result = {r["doc_id"]: r for r in decontamination.benchmark_overlap(table(spark, texts), asked).collect()}
    for i, text in enumerate(texts):
        found, hit, ids = WORD.findall(lower(text)), set(), set()
        for phrase, of in phrases.items():
            for at in range(len(found) - len(phrase) + 1):
                if tuple(found[at : at + len(phrase)]) == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    ids |= of
        got = result[i]
        assert (got["n_words"], got["n_hit"], got["items"], got["contaminated"]) == (len(found), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(found))
    assert result[len(texts) - 1]["near_items"] == [], "the phrases beside the added word are exact"


def test_proximity_matches_allow_slack(spark):
    item = words(9, 13).split()
    asked = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    result = decontamination.benchmark_overlap(table(spark, [" ".join(item[:6] + ["more"] + item[6:])]), asked).first()
    assert (result["items"], result["near_items"], result["n_hit"]) == ([], ["1"], 0)


def test_repeated_passages_go_but_nothing_is_lost(spark):
    passage = "\n".join(words(20 + i, 15) for i in range(5))
    long_line = words(40, 70)
    texts = ODD + [f"{words(50, 9)}\n{passage}\n{words(51, 9)}", f"{words(52, 9)}\n{passage}", f"{long_line}\n{words(53, 5)}", f"{words(54, 5)}\n{long_line}", "short line\nunique one", "short line\nother one"]
    result = {r["row"]["doc_id"]: r["cleaned"] for r in passages.remove_repeats(table(spark, texts)).collect()}
    lines = lambda all_: {line for t in all_ for line in (t or "").split("\n")}
    assert lines(texts) == lines(r["text"] for r in result.values())
    n = len(ODD)
    assert [result[i]["text"] for i in range(n + 1)] == texts[: n + 1]
    assert result[n + 1]["text"].strip() == words(52, 9) and result[n + 1]["removed_words"] == 75
    assert result[n + 3]["text"].strip() == words(54, 5)
    assert [result[i]["text"] for i in (n + 4, n + 5)] == texts[n + 4 :]


def test_short_passages_go_wherever_they_stand(spark):
    texts, expected = [], []
    for i in range(120):
        n = 2 + i % 5
        passage = "\n".join(words(1000 + 10 * i + k, 60 // n + (k == 0) * (60 % n)) for k in range(n)) + "\nend of it"
        around = [words(5000 + 4 * i + k, 7) for k in range(4)]
        texts += [f"{around[0]}\n{passage}\n{around[1]}", f"{around[2]}\n{passage}\n{around[3]}"]
        expected += [texts[-2], f"{around[2]}\n{around[3]}"]
    result = {r["row"]["doc_id"]: r["cleaned"]["text"] for r in passages.remove_repeats(table(spark, texts)).collect()}
    assert [result[i] for i in range(len(texts))] == expected


def test_cuts_do_not_depend_on_what_stands_around():
    text = "\n".join(words(70 + i, 6) for i in range(40))
    cut = passages.line_profile(50).func
    own, same, longer = (next(cut(iter([pa.array(t)])))[-1].as_py()["starts"] for t in ([text], ["one line", text], [f"more\n{text}\nmore"]))
    assert own == same and len(own) > 2
    assert set(own) <= set(longer) and len(longer) <= len(own) + 2


def test_repeated_passages_match_plain_search(spark):
    rng = random.Random(5)
    pool = [words(9000 + i, rng.choice([1, 3, 8, 20, 55])) for i in range(40)]
    texts = []
    for i in range(150):
        at = rng.randrange(36)
        texts.append("\n".join([words(20000 + 2 * i, 4), *pool[at : at + rng.randint(1, 9)], *rng.sample(pool, 2), words(20001 + 2 * i, 4), ""]))
    places = {}
    for i, text in enumerate(texts):
        lines = text.split("\n")[:-1]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= 50:
                    places.setdefault(tuple(lines[a:b]), []).append((i, a, b))
                    break
        for b in range(len(lines), 0, -1):
            for a in range(b - 1, -1, -1):
                if sum(len(x.split()) for x in lines[a:b]) >= 50:
                    if (i, a, b) not in places.setdefault(tuple(lines[a:b]), []):
                        places[tuple(lines[a:b])].append((i, a, b))
                    break
    gone = {(i, k) for found in places.values() for i, a, b in sorted(found)[1:] for k in range(a, b)}
    expected = ["".join(line + "\n" for k, line in enumerate(t.split("\n")[:-1]) if (i, k) not in gone) for i, t in enumerate(texts)]
    result = {r["row"]["doc_id"]: r["cleaned"]["text"] for r in passages.remove_repeats(table(spark, texts)).collect()}
    assert len(gone) > 100 and [result[i] for i in range(len(texts))] == expected


def test_secrets_match_plain_patterns(spark):
    random = "q7Xr2LmP9vZt4KcW8sNb"
    texts = ODD + [f'é token = "{random}" PASSWORD:abc api-key=x', "token=token:abcdefgh AKIA" + "Z9" * 8, "0123456789abcdef" * 2 + " AKIA12", f"see {random}!", "secret : 'aaaaaaa' secret=bbbbbb"]
    result = {r["row"]["doc_id"]: r for r in secrets.find_secrets(table(spark, texts)).collect()}
    assign = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text or "") if len(m[1]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert [(s["start"], s["rank"], s["kind"], s["end"]) for s in result[i]["base"]] == sorted(spans)
    assert [(s["kind"], s["start"], s["end"]) for s in result[len(ODD) + 3]["spans"]] == [("entropy", 4, 24)]


def test_licenses(spark):
    texts = ODD + ["CC-BY and cc by, All rights reserved", "Released under the MIT License.", "GNU General Public License, version 3", "general public"]
    rows = {r["doc_id"]: r for r in table(spark, texts).select("doc_id", licenses.license_marks("text").alias("m")).select("doc_id", "m.*").collect()}
    n = len(ODD)
    assert all(rows[i]["n_base"] == 0 and rows[i]["first_word"] is None and rows[i]["labels"] == "" for i in range(n))
    assert (rows[n]["n_words"], rows[n]["n_base"], rows[n]["first_word"], rows[n]["last_word"], rows[n]["base_labels"]) == (8, 3, 0, 5, "cc-by,reserved")
    assert rows[n + 1]["labels"] == "mit" and rows[n + 2]["labels"] == "gpl,gpl-3.0" and rows[n + 3]["n_base"] == 0
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_license_texts_tags_and_wrapped_names():
    texts = {
        "/*\n * Permission is hereby granted, free\n * of charge, to any person obtaining a copy": "mit",
        "Redistribution and use in source and binary\n  forms, with or without modification": "bsd",
        "# Permission to use, copy, modify, and/or distribute\n# this software for any purpose": "isc",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "SPDX-License-Identifier: AGPL-3.0-only": "agpl-3.0",
        "SPDX-License-Identifier: GPL-2.0+": "gpl-2.0",
        "It is under the LGPL.": "lgpl",
        "AGPLv3": "agpl-3.0",
        "released under the Mozilla\r\n\tPublic\u00a0License": "mpl-2.0",
        "no terms here": "",
    }
    marks = next(licenses.license_marks.func(iter([pa.array(texts)]))).to_pylist()
    assert [m["labels"] for m in marks] == list(texts.values())
    assert marks[1]["spans"] == "bsd:0:51"
    assert len({s for of in licenses.SENTENCES.values() for s in of}) == sum(map(len, licenses.SENTENCES.values()))


def test_languages_are_told_apart(spark):
    english, german = "the thing that was with them there and then", "der und die das ist nicht auch schön über"
    texts = [" ".join(english.split()[i % 9 :] + [str(i)]) for i in range(20)] + [" ".join(german.split()[i % 9 :] + [str(i)]) for i in range(20)]
    model = languages.fit_languages(table(spark, texts, ["en"] * 20 + ["de"] * 20))
    asked = table(spark, ODD + ["that thing was there", "das ist schön"])
    got = [r["p"] for r in asked.select("doc_id", languages.language_of(model)("text").alias("p")).orderBy("doc_id").collect()]
    assert [g["lang_pred"] for g in got[-2:]] == ["en", "de"]
    assert [got[i]["lang_pred"] for i in (0, 1, 2, 5, 6)] == ["und"] * 5
    assert all(0 <= g["score"] <= 1 for g in got)
    assert languages.fit_languages(asked.limit(0)) is None


def test_quality_separates_noise(spark):
    texts = [words(i, 40 + i) for i in range(60)] + ["### " * (20 + i) + "%%% $$$" for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(table(spark, texts), labels).collect()}
    assert kept == set(range(60))
    assert quality.keep_good(table(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_each_task_needs_one_python_worker(spark, monkeypatch):
    plans = []

    def written(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, *args)

    monkeypatch.setattr(passages, "materialize", written)
    monkeypatch.setattr(quality, "materialize", written)
    docs = table(spark, ODD)
    for kept in (quality.keep_good(docs, spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, quality int")), passages.drop_repeats(docs)):
        plans.append(kept._jdf.queryExecution().executedPlan().toString())
    assert {p.count("ArrowEvalPython") for p in plans} == {0, 1}


def test_toxicity_grades_ascend(spark):
    calm = [words(i, 30) for i in range(80)]
    rude = [f"{words(i, 30)} grobian " + "flegel " * (i % 2 * 6) for i in range(80)]
    labels = [(i, 0, 0) for i in range(80)] + [(80 + i, 1, 1 + i % 2) for i in range(80)]
    model = toxicity.fit_toxicity(table(spark, calm + rude), spark.createDataFrame(labels, "doc_id long, toxic int, grade int"))
    assert all(model.thresholds[1:] > model.thresholds[:-1])
    asked = table(spark, ODD + [words(99, 30) + " grobian", words(98, 30) + " grobian" + " flegel" * 6])
    got = [r["s"] for r in asked.select("doc_id", toxicity.severity_of(model)("text").alias("s")).orderBy("doc_id").collect()]
    assert [g["grade"] for g in got] == [0] * len(ODD) + [1, 2]


def test_mix_reaches_targets_and_repeats(spark):
    texts = [words(i, 1 + i % 9) for i in range(600)] + [None, ""]
    docs = table(spark, texts, sources=[None if i % 5 == 4 else "abcd"[i % 5 % 4] for i in range(602)])
    mixed = source_mix.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    rows = sorted(mixed.collect())
    assert rows == sorted(mixed.collect()) and len(rows) == 602
    taken, sizes = {}, {}
    for r in rows:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and abs(taken[r["source"]] - r["target"]) <= 9
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= 45
    assert source_mix.source_targets({"a": 100, "b": 10, None: 100}, (3.0, 1.0, 2.0), 1.5, 2.0) == pytest.approx({"a": 177.0, "b": 20.0, None: 118.0})


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert near_duplicates.keep_one_of_each(none).count() == 0
    assert decontamination.drop_contaminated(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert passages.drop_repeats(none).columns == none.columns
    assert source_mix.take_mix(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert len(toxicity.fit_toxicity(none, labels).terms) == 0


def test_stages_keep_columns(spark):
    docs = table(spark, ODD + [words(60, 90), words(60, 90) + " end"])
    for stage in (near_duplicates.keep_one_of_each, passages.drop_repeats, source_mix.take_mix, lambda d: decontamination.drop_contaminated(d, d.filter("doc_id = 3").withColumnRenamed("doc_id", "item_id"))):
        out = stage(docs)
        assert out.columns == docs.columns and 0 < out.count()

