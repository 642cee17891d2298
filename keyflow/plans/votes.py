"""Favourite colour: count users by their latest valid vote, with retractions.

A vote is a ``user,colour`` line. The whole line is lower-cased, so user
names ignore case; fields are the pieces between commas with trailing empty
pieces dropped and nothing trimmed. ``u,`` and ``,`` are malformed. Only
votes for an allowed colour count; any other vote leaves the user's earlier
vote standing. Votes apply in (partition, offset) order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import string_to_bytes
from keyflow.functions.text import split_fields, utf8_text
from keyflow.plans.words import LOWER_SQL
from keyflow.operators.records import filter_in
from keyflow.operators.running import previous_value, running_totals
from keyflow.operators.tables import retraction_changelog, table_count_by_value
from keyflow.session import materialize, new_run_dir, read_table
from keyflow.sources.logs import position_bucket

VOTE_TOPIC = "vote_log"
# The colours the favourite-colour application accepts.
DEFAULT_COLOURS = ("green", "blue", "red")
VOTE_ORDER = ["partition", "offset"]


def split_votes(log: DataFrame) -> DataFrame:
    """Every record with its decoded line, user and colour fields and the
    reason it cannot be counted as a free-text vote (null when it can)."""
    text = utf8_text(F.col("value"))
    line = F.lower(text)
    fields = split_fields(line, ",")
    return log.select(
        "partition",
        "offset",
        "timestamp",
        F.col("value").isNull().alias("_null"),
        line.alias("line"),
        F.get(fields, 0).alias("user"),
        F.when(F.size(fields) >= 2, F.get(fields, 1)).alias("colour"),
    ).withColumn(
        "reason",
        F.when(F.col("_null"), F.lit("null_value"))
        .when(F.col("line").isNull(), F.lit("not_utf8"))
        .when(~F.col("line").contains(","), F.lit("no_comma"))
        .when(F.col("colour").isNull(), F.lit("missing_colour")),
    ).drop("_null")


def parsed_votes(log: DataFrame) -> DataFrame:
    """Well-formed votes, any colour text: partition, offset, timestamp, user, colour."""
    return split_votes(log).where(F.col("reason").isNull()).select("partition", "offset", "timestamp", "user", "colour")


def valid_votes(log: DataFrame, colours: Sequence[str] = DEFAULT_COLOURS) -> DataFrame:
    """Votes for an allowed colour."""
    return filter_in(parsed_votes(log), "colour", colours)


def vote_rejects(log: DataFrame, colours: Sequence[str] = DEFAULT_COLOURS, split: DataFrame | None = None) -> DataFrame:
    """Every record that is not a counted vote, with the first reason that
    applies (``split``: the records already split, when the caller has them)."""
    s = split_votes(log) if split is None else split
    reason = F.coalesce(F.col("reason"), F.when(~F.col("colour").isin(list(colours)), F.lit("invalid_colour")))
    return s.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def colour_counts(votes: DataFrame) -> DataFrame:
    """colour, count of users whose latest vote it is; emptied colours stay at 0."""
    return table_count_by_value(votes, "user", "colour", VOTE_ORDER)


def colour_changelog(votes: DataFrame, users: DataFrame | None = None, colours: DataFrame | None = None) -> DataFrame:
    """Per vote: step 0 retracts the user's old colour, step 1 adds the new one.
    ``users`` (``user``, ``colour``) and ``colours`` (``colour``, ``count``) tell
    where earlier votes ended, if there were any."""
    return retraction_changelog(
        votes.select("partition", "offset", "user", "colour"),
        "user",
        "colour",
        VOTE_ORDER,
        position_bucket(),
        position_bucket(),
        carried_values=users,
        carried_counts=colours,
    ).select("partition", "offset", F.col("step").cast("int"), "colour", "count")


def colour_periods(votes: DataFrame) -> DataFrame:
    """Unbroken runs of a user's votes for one colour, as periods of time.

    ``valid_from`` is the time of a period's first vote and ``valid_to`` that of
    the vote that starts the user's next one, null for the current period. A
    running count of changes numbers the periods; the vote that starts one also
    ends the one before, so no user's votes need to be in one task.
    """
    seen = previous_value(votes.select("user", "colour", *VOTE_ORDER, "timestamp"), ["user"], VOTE_ORDER, position_bucket(), "colour", "before")
    begins = (F.col("before").isNull() | (F.col("before") != F.col("colour"))).cast("int")
    marked = materialize(seen.select("user", "colour", *VOTE_ORDER, "timestamp", begins.alias("begins")), "colour-changes")
    numbered = running_totals(marked, ["user"], VOTE_ORDER, position_bucket(), {"period": ("sum", F.col("begins"))})
    vote = F.struct(*VOTE_ORDER, "timestamp", "colour")
    own = F.struct("period", vote.alias("vote"), F.lit(None).cast("timestamp").alias("ended"))
    earlier = F.struct((F.col("period") - 1).alias("period"), F.lit(None).cast(marked.select(vote.alias("v")).schema["v"].dataType).alias("vote"), F.col("timestamp").alias("ended"))
    parts = numbered.select("user", F.inline(F.when((F.col("begins") == 1) & (F.col("period") > 1), F.array(own, earlier)).otherwise(F.array(own))))
    periods = parts.groupBy("user", "period").agg(F.min("vote").alias("first"), F.max("ended").alias("valid_to"), F.count("vote").alias("votes"))
    return periods.select("user", "first.colour", "first.partition", "first.offset", F.col("first.timestamp").alias("valid_from"), "valid_to", "votes")


def write_vote_log(votes: DataFrame, path: str, topic: str = "colour-votes-by-user") -> None:
    """Append cleaned votes to a log folder keyed by user, value ``user,colour``."""
    votes.select(
        string_to_bytes(F.col("user")).alias("key"),
        string_to_bytes(F.concat_ws(",", "user", "colour")).alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        "timestamp",
    ).write.mode("append").parquet(path)


def read_vote_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an intermediate vote log back as votes."""
    log = spark.read.parquet(path)
    value = F.col("value").cast("string")
    return log.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("user"),
        F.substring_index(value, ",", -1).alias("colour"),
    )


def favourite_colour_job(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """The whole application: quarantine malformed records, store the
    cleaned votes as an intermediate log, count from that log and write the
    colour table. Returns the written table."""
    split = materialize(split_votes(log), "split-votes")
    vote_rejects(log, split=split).write.mode("errorifexists").parquet(f"{out}/quarantine")
    counted = split.where(F.col("reason").isNull() & F.col("colour").isin(list(DEFAULT_COLOURS)))
    write_vote_log(counted.select("partition", "offset", "timestamp", "user", "colour"), f"{out}/votes-by-user")
    counts = colour_counts(read_vote_log(spark, f"{out}/votes-by-user"))
    counts.write.mode("errorifexists").parquet(f"{out}/colour-counts")
    return spark.read.parquet(f"{out}/colour-counts")


# Queries ---------------------------------------------------------------


def favourite_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per colour of their latest valid vote, emptied colours at 0 (writes the intermediate log, table and quarantine)."""
    log = read_table(spark, data_dir, VOTE_TOPIC)
    return favourite_colour_job(spark, log, new_run_dir(spark, "favourite-colour")).select("colour", "count")


def favourite_colour_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid vote: the old colour's count after removing the user (step 0), then the new colour's count (step 1)."""
    return colour_changelog(valid_votes(read_table(spark, data_dir, VOTE_TOPIC)))


def favourite_colour_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's favourite colours as periods of time."""
    return colour_periods(valid_votes(read_table(spark, data_dir, VOTE_TOPIC)))


def vote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset, user and colour of every decodable line with a comma."""
    s = split_votes(read_table(spark, data_dir, VOTE_TOPIC))
    return s.where(F.col("line").contains(",")).select("partition", "offset", "user", "colour")


def colour_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per colour text of their latest well-formed vote, any colour, emptied colours at 0."""
    return colour_counts(parsed_votes(read_table(spark, data_dir, VOTE_TOPIC)))


def colour_text_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retract-then-add changelog over every well-formed vote, any colour text."""
    return colour_changelog(parsed_votes(read_table(spark, data_dir, VOTE_TOPIC)))


def vote_log_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the counted votes as an intermediate user-keyed log and read it back."""
    out = new_run_dir(spark, "votes-by-user")
    write_vote_log(valid_votes(read_table(spark, data_dir, VOTE_TOPIC)), out)
    return read_vote_log(spark, out).select("partition", "offset", "user", "colour")


def vote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every uncounted vote record with its reason and read the report back."""
    out = new_run_dir(spark, "vote-quarantine")
    vote_rejects(read_table(spark, data_dir, VOTE_TOPIC)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect, tables as views by name) ------------------

_SPLIT_SQL = f"""
  select "partition", "offset", line,
         string_split(regexp_replace(line, ',+$', ''), ',') as fields
  from (select "partition", "offset", {LOWER_SQL.format("try(decode(value))")} as line from vote_log)
  where line is not null and contains(line, ',')
"""

# user and colour fields of every decodable line holding a comma.
VOTE_FIELDS_SQL = f"""
select "partition", "offset", fields[1] as "user",
       case when len(fields) >= 2 then fields[2] end as colour
from ({_SPLIT_SQL})
"""

_PARSED_SQL = f"""select * from ({VOTE_FIELDS_SQL}) where colour is not null"""
_VALID_SQL = f"""select * from ({_PARSED_SQL}) where colour in ('red', 'green', 'blue')"""


# Runs of a user's counted votes for one colour.
FAVOURITE_COLOUR_HISTORY_SQL = f"""
with v as (select x.*, l."timestamp", lag(colour) over w is distinct from colour as begins
           from ({_VALID_SQL}) x join vote_log l using ("partition", "offset") window w as (partition by "user" order by "partition", "offset")),
n as (select *, count(*) filter (where begins) over (partition by "user" order by "partition", "offset") as period from v),
p as (select "user", period, any_value(colour) as colour, min(("partition", "offset", "timestamp")) as f, count(*)::bigint as votes from n group by all)
select "user", colour, f[1] as "partition", f[2] as "offset", f[3] as valid_from,
       lead(f[3]) over (partition by "user" order by period) as valid_to, votes
from p
"""


def _counts_sql(votes: str) -> str:
    return f"""
select e.colour, coalesce(c.n, 0)::bigint as count
from (select distinct colour from ({votes})) e
left join (select colour, count(*) as n
           from (select "user", arg_max(colour, "offset") as colour from ({votes}) group by "user")
           group by colour) c on c.colour = e.colour
"""


def _changelog_sql(votes: str) -> str:
    return f"""
with p as (select *, lag(colour) over (partition by "user" order by "partition", "offset") as prev from ({votes})),
d as (select "partition", "offset", 0 as step, prev as colour, -1 as delta from p where prev is not null
      union all select "partition", "offset", 1 as step, colour, 1 as delta from p)
select "partition", "offset", step::int as step, colour,
       sum(delta) over (partition by colour order by "partition", "offset", step
                        rows between unbounded preceding and current row)::bigint as count
from d
"""


# Users per colour of their latest valid vote (allow-listed colours).
FAVOURITE_COLOUR_SQL = _counts_sql(_VALID_SQL)
# Users per colour text of their latest vote (any colour text).
COLOUR_TEXT_COUNTS_SQL = _counts_sql(_PARSED_SQL)
# Retract-then-add changelog over allow-listed votes.
FAVOURITE_COLOUR_CHANGELOG_SQL = _changelog_sql(_VALID_SQL)
# Retract-then-add changelog over every parsed vote.
COLOUR_TEXT_CHANGELOG_SQL = _changelog_sql(_PARSED_SQL)

# Every record that is not a counted vote, with its first reason.
VOTE_REJECTS_SQL = f"""
select "partition", "offset", reason from (
  select "partition", "offset",
         case when value is null then 'null_value'
              when line is null then 'not_utf8'
              when not contains(line, ',') then 'no_comma'
              when len(fields) < 2 then 'missing_colour'
              when fields[2] not in ('red', 'green', 'blue') then 'invalid_colour' end as reason
  from (select *, string_split(regexp_replace(line, ',+$', ''), ',') as fields
        from (select *, {LOWER_SQL.format("try(decode(value))")} as line from vote_log)))
where reason is not null
"""

# Counted votes read back from the intermediate log.
VOTE_LOG_THROUGH_SQL = f"""select * from ({_VALID_SQL})"""
