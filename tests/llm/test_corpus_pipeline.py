"""All stages of the corpus pipeline in a row, over the smallest tables."""

import os

import corpus_pipeline
from keyflow.session import read_table


def test_pipeline_keeps_whole_documents_once_each_group(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    given = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    result = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(result.columns)
    rows = result.select("doc_id", "text").collect()
    assert 0 < len({r["doc_id"] for r in rows}) < len(given)
    for row in rows:
        lines = given[row["doc_id"]].split("\n")
        assert set((row["text"] or "").split("\n")) <= set(lines) | {""}
    distinct = {r["doc_id"]: r["text"] for r in rows if (r["text"] or "").strip()}
    assert len(set(distinct.values())) == len(distinct), "no text stays under two ids"
