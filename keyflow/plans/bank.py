"""Bank balance: fold JSON transactions into per-account count, balance and time.

A transaction is a JSON object ``{"name", "amount", "date", "time"}``:

* name: a string's text; JSON null gives ``"null"``; arrays and objects
  ``""``; other scalars their JSON text. Case and spaces are kept.
* amount: a number or numeric text truncated toward zero; ``true`` is 1;
  anything else 0.
* instant: ``date + "T" + time left-padded with 0 to 8 characters + "Z"``,
  a strict ISO-8601 UTC instant, truncated to milliseconds.

Records missing a field, with an unparsable instant, or that are not JSON
objects are malformed. Balances are 64-bit; ``time`` is the latest instant,
never before 1970-01-01T00:00:00Z, so late transactions count but never
move it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import string_to_bytes
from keyflow.functions.ints import mod_int32_unsigned, narrow, wide, wrap_int32
from keyflow.functions.json import (
    json_as_long,
    json_as_text,
    json_kind,
    json_string,
    looks_like_object,
    member,
    parse_json_object,
    raw_number,
    scalar_text,
)
from keyflow.functions.text import pad_start, utf8_text
from keyflow.functions.time import epoch, format_instant, instant_text, parse_instant, truncate_millis
from keyflow.operators.running import BUCKET, running_totals
from keyflow.session import materialize, new_run_dir, read_table, spread
from keyflow.sources.dumps import file_elements
from keyflow.sources.logs import LOG_ORDER, with_log_order_buckets

TXN_TOPIC = "txn_log"
DUMPS = "txn_dumps"
_MICROS_PER_DAY = 86_400_000_000


def decode_transaction_text(df: DataFrame, text: Column, keep: list) -> DataFrame:
    """Decode JSON transaction text into name, amount, instant and a
    quarantine ``reason`` (null for a valid transaction).

    The parse and the instant are produced by generators (``inline``), which
    bind them once per row: a later filter on ``reason`` is not pushed into
    them, so nothing expensive runs twice.
    """
    staged = df.select(*keep, text.alias("_text"))
    names = [c for c in staged.columns if c != "_text"]
    parsed = staged.select(
        *names,
        "_text",
        F.inline(F.array(F.struct(
            F.try_parse_json(F.col("_text")).alias("_v"),
            looks_like_object(F.col("_text")).alias("_brace"),
        ))),
    )
    is_obj = F.col("_v").isNotNull() & F.col("_brace")
    fields = ("name", "amount", "date", "time")
    members = parsed.select(
        *names,
        is_obj.alias("_is_obj"),
        *[F.when(is_obj, member(F.col("_v"), n)).alias(f"_{n}") for n in fields],
        raw_number(F.col("_text"), "name", F.col("_name")).alias("_name_raw"),
    )
    instant = truncate_millis(parse_instant(instant_text(json_string(F.col("_date")), json_string(F.col("_time")))))
    timed = members.select(
        *names, "_is_obj", "_name_raw", *[f"_{n}" for n in fields],
        F.inline(F.array(F.struct(instant.alias("instant")))),
    )
    reason = (
        F.when(~F.col("_is_obj"), F.lit("not_json_object"))
        .when(F.col("_name").isNull(), F.lit("missing_name"))
        .when(F.col("_amount").isNull(), F.lit("missing_amount"))
        .when(F.col("_date").isNull(), F.lit("missing_date"))
        .when(F.col("_time").isNull(), F.lit("missing_time"))
        .when(F.col("instant").isNull(), F.lit("bad_instant"))
    )
    return timed.select(
        *names,
        json_as_text(F.col("_name"), F.col("_name_raw")).alias("name"),
        json_as_long(F.col("_amount")).alias("amount"),
        "instant",
        reason.alias("reason"),
    )


def decode_transactions(log: DataFrame) -> DataFrame:
    """Every log record with decoded fields and its quarantine reason (or null)."""
    keep = ["partition", "offset", "timestamp"]
    staged = log.select(*keep, F.col("value").isNull().alias("_null"), utf8_text(F.col("value")).alias("_t"))
    decoded = decode_transaction_text(staged, F.col("_t"), keep + ["_null", F.col("_t").isNull().alias("_bad")])
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(F.col("_bad"), F.lit("not_utf8"))
        .otherwise(F.col("reason"))
    )
    return decoded.withColumn("reason", reason).drop("_null", "_bad")


def transactions(log: DataFrame) -> DataFrame:
    """Valid transactions: partition, offset, timestamp, name, amount, instant."""
    return decode_transactions(log).where(F.col("reason").isNull()).drop("reason")


def transaction_rejects(log: DataFrame) -> DataFrame:
    """partition, offset and reason of every record the balance job can't use."""
    return decode_transactions(log).where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def json_objects(log: DataFrame) -> DataFrame:
    """Records whose value is a UTF-8 JSON object: the object as ``obj``
    (parsed once, by a generator, so the filter doesn't parse again) and the
    decoded ``text``."""
    text = utf8_text(F.col("value"))
    parsed = log.select(
        "partition", "offset", F.inline(F.array(F.struct(text.alias("text"), parse_json_object(text).alias("obj"))))
    )
    return parsed.where(F.col("obj").isNotNull())


def balances(txns: DataFrame) -> DataFrame:
    """name, count, balance and time (latest instant, epoch floor). The
    balance is null where it doesn't fit 64 bits, so one account with absurd
    amounts doesn't stop the others."""
    return txns.groupBy("name").agg(
        F.count(F.lit(1)).alias("count"),
        narrow(F.sum(wide(F.col("amount")))).alias("balance"),
        F.greatest(F.max("instant"), epoch()).alias("time"),
    )


def balance_changelog(txns: DataFrame) -> DataFrame:
    """Each account's count, balance and latest time after every transaction,
    applied in log order (timestamp, partition, offset). A balance is null
    while it doesn't fit 64 bits."""
    return running_balances(with_log_order_buckets(txns, ["name"]), LOG_ORDER, BUCKET)


def balance_totals(txns: DataFrame) -> DataFrame:
    """Per account what :func:`running_balances` carries on: ``count``, ``balance`` (wide) and ``latest``."""
    return txns.groupBy("name").agg(
        F.count(F.lit(1)).alias("count"), F.sum(wide(F.col("amount"))).alias("balance"), F.max("instant").alias("latest")
    )


def running_balances(txns: DataFrame, order: list[str], bucket: Column | str, carried: DataFrame | None = None) -> DataFrame:
    """Each account's count, balance and latest time after every transaction in
    ``order``, going on from the totals in ``carried``, if any."""
    running = running_totals(
        txns,
        ["name"],
        order,
        bucket,
        {"count": ("count", None), "balance": ("sum", wide(F.col("amount"))), "latest": ("max", F.col("instant"))},
        carried,
    )
    return running.select(
        "partition",
        "offset",
        "name",
        F.col("count").cast("bigint"),
        narrow(F.col("balance")).alias("balance"),
        F.greatest(F.col("latest"), epoch()).alias("time"),
    )


def with_time_text(df: DataFrame) -> DataFrame:
    return df.withColumn("time", format_instant(F.col("time")))


def balance_records(table: DataFrame) -> DataFrame:
    """Key/value records: name bytes and ``{"count":C,"balance":B,"time":"T"}``."""
    value = F.to_json(F.struct("count", "balance", format_instant(F.col("time")).alias("time")))
    return table.select(string_to_bytes(F.col("name")).alias("key"), string_to_bytes(value).alias("value"))


def dump_transactions(dumps: DataFrame) -> DataFrame:
    """Valid transactions from downloaded dump files (rejected files skipped)."""
    elements = file_elements(dumps, keep=("file_id",)).select(
        "file_id", "position", F.col("text").alias("_text")
    )
    decoded = decode_transaction_text(elements, F.col("_text"), ["file_id", "position"])
    return decoded.where(F.col("reason").isNull()).drop("reason")


def bank_balance_job(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """The whole application: quarantine malformed records with reasons,
    write the balance table keyed by name and publish balances as JSON
    records. Returns the written balance table (time as text)."""
    decoded = decode_transactions(log)
    decoded.write.mode("errorifexists").parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
    table = balances(decoded.where(F.col("reason").isNull()).drop("reason"))
    table.write.mode("errorifexists").parquet(f"{out}/balances")
    written = spark.read.parquet(f"{out}/balances")
    balance_records(written).write.mode("errorifexists").parquet(f"{out}/balance-records")
    return with_time_text(written)


# Queries ---------------------------------------------------------------


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, TXN_TOPIC))


def bank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: count, 64-bit balance and latest time as text (writes quarantine, table and JSON records)."""
    out = new_run_dir(spark, "bank-balance")
    return bank_balance_job(spark, _log(spark, data_dir), out).select("name", "count", "balance", "time")


def _decoded_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions, decoded once into a written table."""
    return materialize(transactions(_log(spark, data_dir)), "transactions")


def bank_balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's count, balance and latest time (text) after every valid transaction."""
    return with_time_text(balance_changelog(_decoded_once(spark, data_dir)))


def aggregate_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: count, 64-bit balance and latest instant (timestamp, epoch floor)."""
    return balances(transactions(_log(spark, data_dir)))


def running_aggregate_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's running count, balance and latest instant after every valid transaction."""
    return balance_changelog(_decoded_once(spark, data_dir))


def fold_balances_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-record balance fold with 32-bit wrap-around.

    The update (count + 1, balance + amount with wrap-around, later time) is
    associative, so it runs as a bucketed prefix scan: summing amounts
    modulo 2^32 and wrapping the running sum equals wrapping at every step.
    """
    txns = _decoded_once(spark, data_dir).withColumn("_amount32", mod_int32_unsigned(F.col("amount")).cast("decimal(20,0)"))
    running = running_totals(
        with_log_order_buckets(txns, ["name"]),
        ["name"],
        LOG_ORDER,
        BUCKET,
        {"count": ("count", None), "_sum32": ("sum", F.col("_amount32")), "_latest": ("max", F.col("instant"))},
    )
    return running.select(
        "partition",
        "offset",
        "name",
        wrap_int32(F.col("count")).alias("count"),
        wrap_int32(F.col("_sum32")).alias("balance"),
        format_instant(F.greatest(F.col("_latest"), epoch())).alias("time"),
    )


def balances_int32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: count and balance with 32-bit wrap-around."""
    txns = transactions(_log(spark, data_dir))
    return txns.groupBy("name").agg(
        wrap_int32(F.count(F.lit(1))).alias("count"),
        wrap_int32(F.sum(mod_int32_unsigned(F.col("amount")).cast("decimal(20,0)"))).alias("balance"),
    )


def transaction_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON-object payload's name, amount, date and time as text: a
    string's characters, a number or boolean as written, compact JSON for
    arrays and objects (members in written order), null for JSON null or a
    missing member."""
    objs = json_objects(_log(spark, data_dir))

    def text_of(name: str) -> Column:
        v = member(F.col("obj"), name)
        kind = json_kind(v)
        container = kind.startswith("OBJECT") | kind.startswith("ARRAY")
        return (
            F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(container, F.get_json_object(F.col("text"), f"$.{name}"))
            .otherwise(scalar_text(v, raw_number(F.col("text"), name, v)))
            .alias(name)
        )

    return objs.select("partition", "offset", *[text_of(n) for n in ("name", "amount", "date", "time")])


def balance_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances as key/value records: name bytes and a compact JSON value."""
    return balance_records(balances(transactions(_log(spark, data_dir))))


def name_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient text of each JSON-object payload's name member."""
    objs = json_objects(_log(spark, data_dir))
    v = member(F.col("obj"), "name")
    name = json_as_text(v, raw_number(F.col("text"), "name", v))
    return objs.select("partition", "offset", name.alias("name_text"))


def amount_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient 64-bit integer of each JSON-object payload's amount member."""
    objs = json_objects(_log(spark, data_dir))
    return objs.select("partition", "offset", json_as_long(member(F.col("obj"), "amount")).alias("amount_int"))


def padded_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each string time member left-padded with zeros to eight characters, never truncated."""
    objs = json_objects(_log(spark, data_dir))
    t = json_string(member(F.col("obj"), "time"))
    return objs.select("partition", "offset", t.alias("time")).where(F.col("time").isNotNull()).select(
        "partition", "offset", "time", pad_start(F.col("time"), 8, "0").alias("padded")
    )


def parsed_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON-object payload's strict ISO-8601 instant (microseconds), or null."""
    objs = json_objects(_log(spark, data_dir))
    date_s = json_string(member(F.col("obj"), "date"))
    time_s = json_string(member(F.col("obj"), "time"))
    return objs.select("partition", "offset", parse_instant(instant_text(date_s, time_s)).alias("instant"))


def formatted_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid instant as ISO-8601 text to the millisecond, zone independent."""
    p = parsed_instants(spark, data_dir).where(F.col("instant").isNotNull())
    return p.select("partition", "offset", format_instant(truncate_millis(F.col("instant"))).alias("text"))


def latest_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: the latest valid instant to the millisecond, never before the epoch."""
    return balances(transactions(_log(spark, data_dir))).select("name", F.col("time").alias("latest"))


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record the balance job can't use, with the first reason (written, then read back)."""
    out = new_run_dir(spark, "txn-quarantine")
    transaction_rejects(_log(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day: valid transactions and their net amount."""
    txns = transactions(_log(spark, data_dir))
    return txns.groupBy("name", utc_day(F.col("instant")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), narrow(F.sum(wide(F.col("amount")))).alias("net")
    )


def daily_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts with a valid transaction per UTC day.

    Counted exactly by a two-phase distinct: (day, name) pairs are
    de-duplicated map-side and by key, then counted per day. Unlike merging
    per-task sketches, no reducer receives more than its share of pairs.
    """
    txns = transactions(_log(spark, data_dir))
    pairs = txns.select(utc_day(F.col("instant")).alias("day"), "name").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("accounts"))


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dump files into one compact JSON object per line; write the
    lines as text files and the rejected files to a report."""
    from keyflow.sources.dumps import element_lines, rejected_files

    dumps = read_table(spark, data_dir, DUMPS)
    out = new_run_dir(spark, "dump-lines")
    lines = element_lines(dumps)
    lines.write.mode("errorifexists").parquet(f"{out}/lines-table")
    written = spark.read.parquet(f"{out}/lines-table")
    written.select("line").write.mode("errorifexists").option("lineSep", "\n").text(f"{out}/lines")
    rejected_files(dumps).write.mode("errorifexists").parquet(f"{out}/rejected")
    return written.select("file_id", "position", "line")


def transaction_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction texts from the live topic and from dump files, duplicates kept."""
    live = text_values(_log(spark, data_dir)).select(F.lit("log").alias("source"), F.col("line").alias("text"))
    dumped = file_elements(read_table(spark, data_dir, DUMPS)).select(
        F.lit("dump").alias("source"), "text"
    )
    return live.unionByName(dumped)


def text_values(log: DataFrame) -> DataFrame:
    return log.select(utf8_text(F.col("value")).alias("line")).where(F.col("line").isNotNull())


def backfill_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances over dump files and the live topic together."""
    cols = ["name", "amount", "instant"]
    live = transactions(_log(spark, data_dir)).select(*cols)
    dumped = dump_transactions(read_table(spark, data_dir, DUMPS)).select(*cols)
    return with_time_text(balances(live.unionByName(dumped)))


# Reference SQL (DuckDB dialect, tables as views by name) ------------------

# Every txn_log record decoded: name, amount, instant as epoch microseconds
# (us) and milliseconds (ms), and the first quarantine reason (null if valid).
DECODED_TRANSACTIONS_SQL = r"""
with src as (
  select "partition", "offset", "timestamp", value is null as is_null, try(decode(value)) as t from txn_log
), m as (
  select *, t is null and not is_null as bad_utf8,
         coalesce(case when json_valid(t) then json_type(t) = 'OBJECT' end, false) as is_obj
  from src
), f as (
  select *,
         case when is_obj then json_extract(t, '$.name') end as n,
         case when is_obj then json_extract(t, '$.amount') end as a,
         case when is_obj then json_extract(t, '$.date') end as d,
         case when is_obj then json_extract(t, '$.time') end as tm
  from m
), s as (
  select *,
         case when json_type(d) = 'VARCHAR' and json_type(tm) = 'VARCHAR' then
           json_extract_string(d, '$') || 'T'
           || lpad(json_extract_string(tm, '$'), greatest(8, length(json_extract_string(tm, '$')))::int, '0') || 'Z'
         end as itext
  from f
), p as (
  select *,
         case when regexp_full_match(itext, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              then epoch_us(try_strptime(substr(itext, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                   + coalesce(try_cast(rpad(substr(regexp_extract(itext, '\.([0-9]+)Z', 1), 1, 6), 6, '0') as bigint), 0)
         end as us
  from s
)
select "partition", "offset", "timestamp", is_obj,
       case when json_type(n) = 'VARCHAR' then json_extract_string(n, '$')
            when json_type(n) = 'NULL' then 'null'
            when json_type(n) in ('ARRAY', 'OBJECT') then ''
            else json_extract_string(n, '$') end as name,
       case when json_type(a) in ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR')
              then coalesce(try_cast(trunc(try_cast(json_extract_string(a, '$') as decimal(38, 9))) as bigint), 0)
            when json_type(a) = 'BOOLEAN' then case when json_extract_string(a, '$') = 'true' then 1 else 0 end
            when a is null then null
            else 0 end::bigint as amount,
       case when json_type(tm) = 'VARCHAR' then json_extract_string(tm, '$') end as time_str,
       us,
       floor(us / 1000)::bigint as ms,
       case when is_null then 'null_value'
            when bad_utf8 then 'not_utf8'
            when not is_obj then 'not_json_object'
            when n is null then 'missing_name'
            when a is null then 'missing_amount'
            when d is null then 'missing_date'
            when tm is null then 'missing_time'
            when us is null then 'bad_instant' end as reason
from p
"""

VALID_TRANSACTIONS_SQL = f"select * from ({DECODED_TRANSACTIONS_SQL}) where reason is null"
_OBJECT_TXN_SQL = f"select * from ({DECODED_TRANSACTIONS_SQL}) where is_obj"


def _instant_sql(ms: str) -> str:
    """Epoch milliseconds as an absolute instant (zone independent)."""
    return f"(to_timestamp(0) + to_microseconds(({ms}) * 1000))"


def _instant_text_sql(ms: str) -> str:
    """Epoch milliseconds as yyyy-MM-ddTHH:mm:ss[.SSS]Z, zone independent."""
    frac = f"((({ms}) % 1000) + 1000) % 1000"
    return (
        f"(strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S')"
        f" || case when {frac} <> 0 then '.' || lpad(({frac})::varchar, 3, '0') else '' end || 'Z')"
    )


def _wrap32_sql(x: str) -> str:
    m = f"((({x}) % 4294967296) + 4294967296) % 4294967296"
    return f"(case when {m} >= 2147483648 then {m} - 4294967296 else {m} end)::int"


_RUNNING_SQL = f"""
select "partition", "offset", name,
       count(*) over w as c, sum(amount) over w as b, greatest(max(ms) over w, 0) as t,
       sum(((amount % 4294967296) + 4294967296) % 4294967296) over w as b32
from ({VALID_TRANSACTIONS_SQL})
window w as (partition by name order by "timestamp", "partition", "offset" rows between unbounded preceding and current row)
"""

# Per account: transactions, 64-bit balance and latest instant (epoch floor).
AGGREGATE_BY_NAME_SQL = f"""
select name, count(*)::bigint as count, sum(amount)::bigint as balance,
       {_instant_sql("greatest(max(ms), 0)")} as time
from ({VALID_TRANSACTIONS_SQL}) group by name
"""

# The balance table with the time as ISO-8601 text.
BANK_BALANCE_SQL = f"""
select name, count(*)::bigint as count, sum(amount)::bigint as balance,
       {_instant_text_sql("greatest(max(ms), 0)")} as time
from ({VALID_TRANSACTIONS_SQL}) group by name
"""

# Balance after every valid transaction, time as text.
BALANCE_CHANGELOG_SQL = f"""
select "partition", "offset", name, c::bigint as count, b::bigint as balance, {_instant_text_sql("t")} as time
from ({_RUNNING_SQL})
"""

# Balance after every valid transaction, time as an instant.
RUNNING_AGGREGATE_SQL = f"""
select "partition", "offset", name, c::bigint as count, b::bigint as balance, {_instant_sql("t")} as time
from ({_RUNNING_SQL})
"""

# The per-record fold with 32-bit wrap-around.
FOLD_INT32_SQL = f"""
select "partition", "offset", name, {_wrap32_sql("c")} as count, {_wrap32_sql("b32")} as balance,
       {_instant_text_sql("t")} as time
from ({_RUNNING_SQL})
"""

# Per account count and balance with 32-bit wrap-around.
INT32_BALANCES_SQL = f"""
select name, {_wrap32_sql("count(*)")} as count,
       {_wrap32_sql("sum(((amount % 4294967296) + 4294967296) % 4294967296)")} as balance
from ({VALID_TRANSACTIONS_SQL}) group by name
"""

# Latest instant per account, never before the epoch.
LATEST_INSTANTS_SQL = f"""
select name, {_instant_sql("greatest(max(ms), 0)")} as latest from ({VALID_TRANSACTIONS_SQL}) group by name
"""

# Transactions and net amount per account and UTC day.
DAILY_ACTIVITY_SQL = f"""
select name, make_timestamp(ms * 1000)::date as day, count(*)::bigint as transactions, sum(amount)::bigint as net
from ({VALID_TRANSACTIONS_SQL}) group by all
"""

# Distinct accounts per UTC day.
DAILY_DISTINCT_SQL = f"""
select make_timestamp(ms * 1000)::date as day, count(distinct name)::double as accounts
from ({VALID_TRANSACTIONS_SQL}) group by all
"""

# Every record the balance job can't use, with its first reason.
TXN_REJECTS_SQL = f"""select "partition", "offset", reason from ({DECODED_TRANSACTIONS_SQL}) where reason is not null"""

# Balances as key/value records with a JSON value.
BALANCE_RECORDS_SQL = f"""
select encode(name) as key,
       encode('{{"count":' || count || ',"balance":' || balance || ',"time":"' || time || '"}}') as value
from ({BANK_BALANCE_SQL})
"""

# Lenient name text of every JSON-object record.
NAME_TEXTS_SQL = f"""select "partition", "offset", name as name_text from ({_OBJECT_TXN_SQL})"""

# Lenient integer amount of every JSON-object record.
AMOUNT_INTS_SQL = f"""select "partition", "offset", amount as amount_int from ({_OBJECT_TXN_SQL})"""

# Time strings left-padded to eight characters.
PADDED_TIMES_SQL = f"""
select "partition", "offset", time_str as time, lpad(time_str, greatest(8, length(time_str))::int, '0') as padded
from ({_OBJECT_TXN_SQL}) where time_str is not null
"""

# Parsed instants (microseconds) of every JSON-object record.
PARSED_INSTANTS_SQL = f"""
select "partition", "offset", to_timestamp(0) + to_microseconds(us) as instant from ({_OBJECT_TXN_SQL})
"""

# Valid instants as ISO-8601 text to the millisecond.
FORMATTED_INSTANTS_SQL = f"""
select "partition", "offset", {_instant_text_sql("ms")} as text from ({_OBJECT_TXN_SQL}) where us is not null
"""


def _field_text_sql(name: str) -> str:
    """A member's text: characters of a string, a number as written, compact
    JSON of arrays and objects in written order, null for JSON null or absent."""
    member = f"json_extract(t, '$.{name}')"
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    pattern = '"' + name + r'"[ \t\r\n]*:[ \t\r\n]*(' + number + ")"
    written = (
        f"list_filter(regexp_extract_all(t, '{pattern}', 1), "
        f"lambda c: try_cast(c as double) = try_cast(json_extract_string({member}, '$') as double))[1]"
    )
    return f"""case when {member} is null or json_type({member}) = 'NULL' then null
            when json_type({member}) in ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              then coalesce({written}, json_extract_string({member}, '$'))
            when json_type({member}) in ('ARRAY', 'OBJECT') then {member}::varchar
            else json_extract_string({member}, '$') end"""


# name, amount, date and time text of every JSON-object payload.
TRANSACTION_FIELDS_SQL = f"""
select "partition", "offset", {_field_text_sql("name")} as name, {_field_text_sql("amount")} as amount,
       {_field_text_sql("date")} as date, {_field_text_sql("time")} as time
from (select "partition", "offset", try(decode(value)) as t from txn_log)
where coalesce(case when json_valid(t) then json_type(t) = 'OBJECT' end, false)
"""
