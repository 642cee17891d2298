"""Record-operator jobs over the text and vote topics: the single steps of
the word-count and favourite-colour chains, each over a whole topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import tokenize_words, utf8_text
from keyflow.operators.records import filter_contains, filter_in, flat_map_values, map_values, select_key
from keyflow.plans.votes import DEFAULT_COLOURS, VOTE_FIELDS_SQL, VOTE_TOPIC, parsed_votes
from keyflow.plans.words import LOWER_SQL, TEXT_TOPIC
from keyflow.session import read_table


def _text_log(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    log = read_table(spark, data_dir, table)
    return log.select("partition", "offset", "key", utf8_text(F.col("value")).alias("value")).where(
        F.col("value").isNotNull()
    )


def lowercase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable text line lower-cased, key kept (``mapValues``)."""
    return map_values(_text_log(spark, data_dir, TEXT_TOPIC), F.lower("value"))


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per token of each lower-cased line (``flatMapValues``)."""
    lines = map_values(_text_log(spark, data_dir, TEXT_TOPIC), tokenize_words(F.lower("value")))
    return flat_map_values(lines, F.col("value")).select("partition", "offset", "position", "key", "value")


def votes_with_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased vote lines holding the separator (``filter`` with contains)."""
    lines = map_values(_text_log(spark, data_dir, VOTE_TOPIC), F.lower("value"))
    return filter_contains(lines, "value", ",").select("partition", "offset", "value")


def votes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed votes re-keyed by user, the colour as value (``selectKey``)."""
    votes = parsed_votes(read_table(spark, data_dir, VOTE_TOPIC))
    keyed = select_key(votes, F.col("user"))
    return keyed.select("partition", "offset", "key", F.col("colour").alias("value"))


def allowed_colour_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes whose colour is on the allow-list (``filter`` with a list)."""
    votes = parsed_votes(read_table(spark, data_dir, VOTE_TOPIC))
    return filter_in(votes, "colour", DEFAULT_COLOURS).select("partition", "offset", "user", "colour")


# Reference SQL (DuckDB dialect, tables as views by name) ------------------

# Decodable text lines lower-cased, key kept.
LOWER_LINES_SQL = f"""
select "partition", "offset", key, {LOWER_SQL.format("try(decode(value))")} as value
from line_log where value is not null and try(decode(value)) is not null
"""

# One row per token of each lower-cased line.
LINE_WORDS_SQL = f"""
select "partition", "offset", (pos - 1)::int as position, key, word as value
from (select "partition", "offset", key, unnest(tokens) as word, unnest(generate_series(1, len(tokens))) as pos
      from (select "partition", "offset", key,
                   case when line <> '' and rtrim(line, ' ') = '' then []::varchar[]
                        else string_split(rtrim(line, ' '), ' ') end as tokens
            from (select "partition", "offset", key, value as line from ({LOWER_LINES_SQL}))))
"""

# Lower-cased vote lines holding a comma.
COMMA_LINES_SQL = f"""
select "partition", "offset", {LOWER_SQL.format("try(decode(value))")} as value
from vote_log
where value is not null and try(decode(value)) is not null and contains(try(decode(value)), ',')
"""

# Well-formed votes for an allowed colour.
ALLOWED_VOTES_SQL = f"""select * from ({VOTE_FIELDS_SQL}) where colour in ('red', 'green', 'blue')"""

# Well-formed votes keyed by user with the colour as value.
VOTES_BY_USER_SQL = f"""select "partition", "offset", "user" as key, colour as value from ({VOTE_FIELDS_SQL}) where colour is not null"""
