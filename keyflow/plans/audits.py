"""Audits of account balances: late and repeated transactions, accounts split
over several spellings, and overdrafts. Transactions are read as in
:mod:`keyflow.plans.bank`; totals are null where they don't fit 64 bits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.ints import narrow, wide
from keyflow.functions.text import utf8_text
from keyflow.operators.repeats import distinct_with_copies
from keyflow.operators.running import BUCKET, running_totals
from keyflow.plans.bank import TXN_TOPIC, VALID_TRANSACTIONS_SQL, decode_transaction_text, transactions, utc_day
from keyflow.plans.words import LOWER_SQL
from keyflow.session import materialize, read_table, spread
from keyflow.sources.logs import LOG_ORDER, with_log_order_buckets


def restated_balances(txns: DataFrame) -> DataFrame:
    """Each account's balance at the end of every day it has a transaction on:
    as ``reported`` from what had been appended by then, and as ``restated``
    with everything that arrived later.

    An amount counts for a reported balance from the later of its own day and
    the day it was appended, so both balances are running sums over days; an
    account has one row per day in them, whatever its number of transactions.
    """
    own, appended = utc_day(F.col("instant")), utc_day(F.col("timestamp"))
    amount, none = wide(F.col("amount")), F.lit(0).cast("decimal(38,0)")
    moves = txns.select("name", F.inline(F.array(
        F.struct(own.alias("day"), amount.alias("restated"), none.alias("reported"), F.lit(True).alias("listed")),
        F.struct(F.greatest(own, appended).alias("day"), none.alias("restated"), amount.alias("reported"), F.lit(False).alias("listed")),
    )))
    by_day = moves.groupBy("name", "day").agg(F.sum("restated").alias("restated"), F.sum("reported").alias("reported"), F.max("listed").alias("listed"))
    upto = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = by_day.select("name", "day", "listed", *[narrow(F.sum(c).over(upto)).alias(c) for c in ("reported", "restated")])
    return totals.where("listed").drop("listed")


def retried_amounts(log: DataFrame) -> DataFrame:
    """Accounts with transactions that were appended more than once: the number
    of ``retries`` (copies beyond the first), their sum as ``excess`` and the
    ``balance`` without them.

    Copies are records of equal key and value bytes anywhere in the topic (null
    keys are equal). They are counted before decoding, so each text is parsed once.
    """
    records = distinct_with_copies(log.select("key", "value"))
    decoded = decode_transaction_text(records, utf8_text(F.col("value")), ["copies"]).where(F.col("reason").isNull())
    amount, more = wide(F.col("amount")), F.col("copies") - 1
    by_name = decoded.groupBy("name").agg(F.sum(more).alias("retries"), F.sum(amount * more).alias("excess"), F.sum(amount).alias("balance"))
    return by_name.where("retries > 0").select("name", "retries", narrow(F.col("excess")).alias("excess"), narrow(F.col("balance")).alias("balance"))


def split_accounts(txns: DataFrame) -> DataFrame:
    """Accounts whose name is written in several ways: equal but for case and
    spaces at both ends. ``spellings`` are in code point order."""
    by_spelling = txns.groupBy("name").agg(F.count(F.lit(1)).alias("count"), F.sum(wide(F.col("amount"))).alias("balance"))
    account = F.lower(F.trim("name")).alias("account")
    joined = by_spelling.groupBy(account).agg(F.array_sort(F.collect_list("name")).alias("spellings"), F.sum("count").alias("count"), F.sum("balance").alias("balance"))
    return joined.where(F.size("spellings") > 1).select("account", "spellings", "count", narrow(F.col("balance")).alias("balance"))


def overdrafts(txns: DataFrame) -> DataFrame:
    """Unbroken runs of an account's transactions, in log order, that each leave
    its balance below 0.

    The balance before a transaction is the one after it less its amount, so
    each row tells whether it begins or ends a run. A running count of
    beginnings numbers the runs; neither step holds an account in one task.
    """
    aggs = {"balance": ("sum", wide(F.col("amount")))}
    after = running_totals(with_log_order_buckets(txns, ["name"]), ["name"], LOG_ORDER, BUCKET, aggs)
    below, was_below = F.col("balance") < 0, F.col("balance") - F.col("amount") < 0
    marked = after.select("name", *LOG_ORDER, "balance", below.alias("below"), (below & ~was_below).cast("int").alias("begins")).where(below | was_below)
    written = materialize(marked, "overdrawn")
    runs = running_totals(with_log_order_buckets(written, ["name"]), ["name"], LOG_ORDER, BUCKET, {"run": ("sum", F.col("begins"))})
    first = F.min(F.when(F.col("below"), F.struct(*LOG_ORDER)))
    by_run = runs.groupBy("name", "run").agg(
        first.alias("first"), F.max(F.when(~F.col("below"), F.col("timestamp"))).alias("ended"),
        F.count_if("below").alias("transactions"), F.min(F.when(F.col("below"), F.col("balance"))).alias("lowest"),
    )
    return by_run.select("name", "first.partition", "first.offset", F.col("first.timestamp").alias("started"), "ended", "transactions", narrow(F.col("lowest")).alias("lowest"))


# Queries ---------------------------------------------------------------


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions(spread(read_table(spark, data_dir, TXN_TOPIC)))


def daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's closing balance per day, as known that evening and after late transactions."""
    return restated_balances(_transactions(spark, data_dir))


def retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose balance counts some transactions more than once, and by how much."""
    return retried_amounts(read_table(spark, data_dir, TXN_TOPIC))


def account_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose transactions are split over several spellings of one name."""
    return split_accounts(_transactions(spark, data_dir))


def overdraft_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which an account was overdrawn, with its length and lowest balance."""
    return overdrafts(materialize(_transactions(spark, data_dir), "transactions"))


# Reference SQL (DuckDB dialect, tables as views by name) ------------------

# Closing balance per account and day, as known that evening and restated.
DAILY_RESTATEMENT_SQL = f"""
with t as (select name, amount, make_timestamp(ms * 1000)::date as day, ("timestamp" at time zone 'UTC')::date as appended
           from ({VALID_TRANSACTIONS_SQL}))
select d.name, d.day, coalesce(sum(t.amount) filter (where t.appended <= d.day), 0)::bigint as reported, sum(t.amount)::bigint as restated
from (select distinct name, day from t) d join t on t.name = d.name and t.day <= d.day
group by all
"""

# Copies of transactions beyond the first, their sum, and the balance without them.
RETRY_AUDIT_SQL = f"""
with v as (select x.*, l.key, l.value from ({VALID_TRANSACTIONS_SQL}) x
           join txn_log l on l."partition" = x."partition" and l."offset" = x."offset"),
r as (select any_value(name) as name, any_value(amount) as amount, count(*) as n from v group by key, value)
select name, sum(n - 1)::bigint as retries, sum(amount * (n - 1))::bigint as excess, sum(amount)::bigint as balance
from r group by name having sum(n - 1) > 0
"""

# Accounts written in several ways.
ACCOUNT_SPELLINGS_SQL = f"""
select account, list_sort(list(distinct name)) as spellings, count(*)::bigint as count, sum(amount)::bigint as balance
from (select *, {LOWER_SQL.format("trim(name, ' ')")} as account from ({VALID_TRANSACTIONS_SQL}))
group by account having count(distinct name) > 1
"""

# Runs of transactions that leave an account below 0.
OVERDRAFT_PERIODS_SQL = f"""
with b as (select *, sum(amount) over w as balance, lead("timestamp") over w as next_time
           from ({VALID_TRANSACTIONS_SQL}) window w as (partition by name order by "timestamp", "partition", "offset")),
g as (select *, count(*) filter (where balance >= 0) over (partition by name order by "timestamp", "partition", "offset") as g from b)
select name, arg_min("partition", ("timestamp", "partition", "offset")) as "partition", arg_min("offset", ("timestamp", "partition", "offset")) as "offset",
       min("timestamp") as started, arg_max(struct_pack(t := next_time), ("timestamp", "partition", "offset")).t as ended,
       count(*)::bigint as transactions, min(balance)::bigint as lowest
from g where balance < 0 group by name, g
"""
