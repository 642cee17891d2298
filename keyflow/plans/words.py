"""Word count over a topic of text lines.

Lines are record values decoded as UTF-8 (null and invalid values skipped),
lower-cased with Spark's ``lower`` (Unicode default mapping, no locale) and
split on U+0020 only, with the empty-token rules of
:func:`keyflow.functions.text.tokenize_words`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import bytes_to_long, long_to_bytes, string_to_bytes
from keyflow.functions.text import tokenize_words
from keyflow.operators.records import flat_map_values
from keyflow.operators.running import BUCKET, running_totals
from keyflow.operators.tables import count_by_key
from keyflow.session import materialize, new_run_dir, read_table, spread
from keyflow.sources.logs import LOG_ORDER, text_records, with_log_order_buckets

TEXT_TOPIC = "line_log"


def line_tokens(log: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the token list of each decodable line."""
    return text_records(log).select("partition", "offset", "timestamp", tokenize_words(F.lower("line")).alias("tokens"))


def word_occurrences(log: DataFrame) -> DataFrame:
    """One row per token: its record's position, token index and the word."""
    return flat_map_values(line_tokens(log), F.col("tokens"), name="word").drop("tokens")


def count_words(log: DataFrame) -> DataFrame:
    """word, count: occurrences of every word over all lines."""
    return count_by_key(word_occurrences(log).select("word"), "word").select(
        "word", F.col("count").cast("bigint")
    )


def word_changelog(log: DataFrame) -> DataFrame:
    """The running count of a word after each of its occurrences, in log
    order (timestamp, partition, offset), then by position in the line. The
    occurrences are written once: counting them takes several passes."""
    occ = with_log_order_buckets(materialize(word_occurrences(log), "word-occurrences"), ["word"])
    counted = running_totals(occ, ["word"], [*LOG_ORDER, "position"], BUCKET, {"count": ("count", None)})
    return counted.select("partition", "offset", "position", "word", F.col("count").cast("bigint"))


def encode_counts(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Key/value records: UTF-8 word bytes and an 8-byte big-endian count."""
    return counts.select(string_to_bytes(F.col(word)).alias("key"), long_to_bytes(F.col(count)).alias("value"))


def decode_counts(records: DataFrame) -> DataFrame:
    """Inverse of :func:`encode_counts`, keeping the raw key and value."""
    return records.select(
        "key", "value", F.col("key").cast("string").alias("word"), bytes_to_long(F.col("value")).alias("count")
    )


# Queries ---------------------------------------------------------------


def _text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT_TOPIC)


def word_count_job(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """The whole application: count words over the topic from its earliest
    offset, write the word-count table and publish the counts as key/value
    records. Returns the written table."""
    count_words(log).write.mode("errorifexists").parquet(f"{out}/word-counts")
    table = spark.read.parquet(f"{out}/word-counts")
    encode_counts(table).write.mode("errorifexists").parquet(f"{out}/word-count-records")
    return table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the whole text-lines topic (table and records written)."""
    log = _text_log(spark, data_dir)
    return word_count_job(spark, log, new_run_dir(spark, "word-count")).select("word", "count")


def word_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """partition, offset and the lower-cased token list of each line."""
    return line_tokens(_text_log(spark, data_dir)).select("partition", "offset", "tokens")


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One running-count update per word occurrence; the changelog is also
    written as key/value records keyed by word."""
    out = new_run_dir(spark, "word-changelog")
    word_changelog(spread(_text_log(spark, data_dir))).write.mode("errorifexists").parquet(f"{out}/changelog")
    changelog = spark.read.parquet(f"{out}/changelog")
    word_changelog_records(changelog).write.mode("errorifexists").parquet(f"{out}/records")
    return changelog.select("partition", "offset", "position", "word", "count")


def word_count_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts encoded as key/value log records and decoded back."""
    return decode_counts(encode_counts(count_words(_text_log(spark, data_dir))))


def word_changelog_records(changelog: DataFrame) -> DataFrame:
    """Changelog rows as key/value records keyed by word."""
    return changelog.select(
        "partition",
        "offset",
        "position",
        string_to_bytes(F.col("word")).alias("key"),
        long_to_bytes(F.col("count")).alias("value"),
    )


def publish_word_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word-count changelog as key/value records to a log folder and
    read the folder back; each run writes a fresh folder, so a rerun never
    duplicates records."""
    out = new_run_dir(spark, "word-changelog")
    records = word_changelog_records(word_changelog(spread(_text_log(spark, data_dir))))
    records.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "position", "key", "value")


def ingest_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as null-keyed line records, one per ``\\n``-ended line."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").alias("value")
    )


def distinct_words_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct words, counted exactly by a distributed distinct
    (words de-duplicated map-side, then by key) and a count of the result;
    no single task merges every partition's state."""
    occ = word_occurrences(_text_log(spark, data_dir))
    distinct = occ.select("word").distinct()
    return distinct.agg(F.count(F.lit(1)).cast("double").alias("distinct_words"))


def heavy_hitter_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all occurrences, with counts.

    Counts come from a partially aggregated group-by, so each estimate is the
    exact count; the total number of occurrences is one scalar aggregate.
    """
    counts = materialize(count_words(_text_log(spark, data_dir)), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(total * share)).select(
        "word", F.col("count").cast("double").alias("count")
    )


# Reference SQL (DuckDB dialect, tables as views by name) ------------------

# Lower-casing as Java and Spark do it: a capital sigma that ends a word
# becomes the final form.
LOWER_SQL = r"lower(regexp_replace({0}, '(\pL)Σ($|[^\pL])', '\1ς\2', 'g'))"

_LINES_SQL = f"""
  select "partition", "offset", "timestamp", {LOWER_SQL.format("try(decode(value))")} as line
  from line_log where value is not null and try(decode(value)) is not null
"""

_TOKENS_SQL = f"""
  select "partition", "offset", "timestamp",
         case when line <> '' and rtrim(line, ' ') = '' then []::varchar[]
              else string_split(rtrim(line, ' '), ' ') end as tokens
  from ({_LINES_SQL})
"""

# Occurrences of every lower-cased word.
WORD_COUNT_SQL = f"""
select word, count(*)::bigint as count
from (select unnest(tokens) as word from ({_TOKENS_SQL}))
group by word
"""

# Token list of every decodable line.
LINE_TOKENS_SQL = f"""select "partition", "offset", tokens from ({_TOKENS_SQL})"""

# Running count of each word after each occurrence, in log order.
WORD_CHANGELOG_SQL = f"""
select "partition", "offset", (pos - 1)::int as position, word,
       count(*) over (partition by word order by "timestamp", "partition", "offset", pos
                      rows between unbounded preceding and current row)::bigint as count
from (select "partition", "offset", "timestamp", unnest(tokens) as word,
             unnest(generate_series(1, len(tokens))) as pos
      from ({_TOKENS_SQL}))
"""

# Number of distinct words.
DISTINCT_WORDS_SQL = f"""
select count(distinct word)::double as distinct_words
from (select unnest(tokens) as word from ({_TOKENS_SQL}))
"""

# Words making up at least 0.1% of all occurrences, with their counts.
HEAVY_HITTERS_SQL = f"""
select word, count::double as count from ({WORD_COUNT_SQL})
where count >= 0.001 * (select count(*) from (select unnest(tokens) from ({_TOKENS_SQL})))
"""

# Word counts as UTF-8 key bytes and 8-byte big-endian values, decoded back.
WORD_COUNT_PAYLOADS_SQL = f"""
select encode(word) as key, from_hex(lpad(to_hex(count), 16, '0')) as value, word, count
from ({WORD_COUNT_SQL})
"""

# The word changelog as key/value records.
WORD_CHANGELOG_RECORDS_SQL = f"""
select "partition", "offset", position, encode(word) as key, from_hex(lpad(to_hex(count), 16, '0')) as value
from ({WORD_CHANGELOG_SQL})
"""

