"""Appending to the customer topic and consuming it from committed positions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflow.plans import customer_messages as cm
from keyflow.plans.customers import V1_FIELDS, V2_FIELDS, valid_customers
from keyflow.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_root, request):
    names = ("customer_forms", "schema_versions", "customer_msgs", "offset_commits")
    return {n: read_table(spark, f"{data_root}/{request.param}", n) for n in names}


def _in_order(rows, times, first):
    """Whether each partition's offsets follow ``first`` without gaps, in form order."""
    by_partition = defaultdict(list)
    for r in rows:
        by_partition[r["partition"]].append((r["offset"], times[r["form_id"]], r["form_id"]))
    for partition, mine in by_partition.items():
        mine.sort()
        assert [o for o, *_ in mine] == list(range(first[partition] + 1, first[partition] + 1 + len(mine)))
        assert [m[1:] for m in mine] == sorted(m[1:] for m in mine)
    return {p: max(m)[0] for p, m in by_partition.items()}


def test_appends_go_on_after_the_last_message(spark, tables, tmp_dir):
    forms, registry, topic = tables["customer_forms"], tables["schema_versions"], tables["customer_msgs"]
    times = {r["form_id"]: r["submitted_at"] for r in forms.collect()}
    ends = {r["partition"]: r["end"] for r in topic.groupBy("partition").agg(F.max("offset").alias("end")).collect()}
    one = cm.append_forms(forms, registry, topic, tmp_dir).collect()
    assert len(one) == valid_customers(forms).count()
    ends |= _in_order(one, times, ends)
    _in_order(cm.append_forms(forms, registry, topic, tmp_dir).collect(), times, ends)
    assert spark.read.parquet(f"{tmp_dir}/quarantine").count() == 2 * (len(times) - len(one))
    assert sorted(bytes(r["value"]) for r in one) == sorted(bytes(r["value"]) for r in cm.form_messages(forms, registry).collect())


def test_resumed_consumer_reads_each_message_once(spark, tables, tmp_dir):
    topic, commits, registry = tables["customer_msgs"], tables["offset_commits"], tables["schema_versions"]
    mine = commits.where("group_id = 'export-job' and topic = 'customer-avro'").collect()
    positions = {}
    for r in sorted(mine, key=lambda r: (r["committed_at"], r["offset"])):
        positions[r["partition"]] = r["offset"]
    everything = cm.decode_customer_log(topic, registry, 2).where("error is null").select("partition", "offset", *V2_FIELDS)
    want = {tuple(r) for r in everything.collect() if r["offset"] > positions.get(r["partition"], -1)}
    got = cm.resume_export(topic, commits, registry, tmp_dir).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert cm.resume_export(topic, commits, registry, tmp_dir).count() == 0


@pytest.mark.parametrize("consume, fields, defaults", [
    (cm.consume_as_v1, V1_FIELDS, {"automated_email": True}),
    (cm.consume_as_v2, V2_FIELDS, {"phone_number": None, "email": "missing@example.com"}),
])
def test_consumers_fill_in_their_own_defaults(spark, data_root, consume, fields, defaults):
    data_dir = f"{data_root}/sf0.01"
    writer = cm.decode_customer_log(read_table(spark, data_dir, "customer_msgs"), read_table(spark, data_dir, "schema_versions"))
    other = 2 if fields is V1_FIELDS else 1
    want = {(r["partition"], r["offset"]): tuple((r.asDict() | (defaults if r["schema_id"] == other else {}))[f] for f in fields)
            for r in writer.where("error is null").collect()}
    assert {(r["partition"], r["offset"]): tuple(r[f] for f in fields) for r in consume(spark, data_dir).collect()} == want
