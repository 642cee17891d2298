"""Cyclists with nested team histories.

Stints are deduplicated (copies share a ``stint_id``), their calendar dates
become days since 1970-01-01, stints with an impossible date are left out
and stints of unknown cyclists dropped. Each cyclist's history is an array
sorted by start day, end day, then team; a career is a bounded list, so one
cyclist's stints are gathered per key after a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.dates import epoch_days
from keyflow.session import new_run_dir, read_table
from keyflow.sources.avro_files import read_avro, schema_field_names, write_avro
from keyflow.sources.registry import schema_text

CYCLISTS = "cyclists"
STINTS = "team_stints"
CYCLIST_SCHEMA_ID = 3
STINT_TYPE = "array<struct<equipo:string,fecha_inicio:int,fecha_fin:int>>"


def stint_days(stints: DataFrame) -> DataFrame:
    """stint_id, cyclist_id, equipo and both dates as days since 1970."""
    return stints.dropDuplicates(["stint_id"]).select(
        "stint_id",
        "cyclist_id",
        "equipo",
        epoch_days(F.col("start_year"), F.col("start_month"), F.col("start_day")).alias("fecha_inicio"),
        epoch_days(F.col("end_year"), F.col("end_month"), F.col("end_day")).alias("fecha_fin"),
    )


def nested_cyclists(cyclists: DataFrame, stints: DataFrame) -> DataFrame:
    """One row per cyclist with the ordered array of their kept stints."""
    kept = stint_days(stints).where(F.col("fecha_inicio").isNotNull() & F.col("fecha_fin").isNotNull())
    histories = kept.groupBy("cyclist_id").agg(
        F.array_sort(F.collect_list(F.struct("fecha_inicio", "fecha_fin", "equipo"))).alias("_sorted")
    )
    trayectoria = F.transform(
        F.col("_sorted"), lambda s: F.struct(s["equipo"].alias("equipo"), s["fecha_inicio"].alias("fecha_inicio"), s["fecha_fin"].alias("fecha_fin"))
    )
    joined = cyclists.join(histories, "cyclist_id", "left")
    return joined.select(
        "cyclist_id",
        "nombre",
        "altura",
        "peso",
        "activo",
        F.coalesce(F.col("emails"), F.array().cast("array<string>")).alias("emails"),
        F.coalesce(trayectoria, F.array().cast(STINT_TYPE)).alias("trayectoria"),
        "strava",
    )


def roster_timeline(cyclists: DataFrame, stints: DataFrame) -> DataFrame:
    """How many known cyclists each team had over time, as the longest spans of
    days with one number of riders.

    Stints open and close days. Per team and cyclist they are summed so that
    overlapping stints count once; what remains opens or closes a day for the
    team. Every running sum has at most one row per calendar day.
    """
    valid = stint_days(stints).where("fecha_inicio <= fecha_fin").join(cyclists.select("cyclist_id").distinct(), "cyclist_id", "left_semi")
    edges = valid.select("equipo", "cyclist_id", F.inline(F.array(
        F.struct(F.col("fecha_inicio").alias("day"), F.lit(1).alias("change")), F.struct((F.col("fecha_fin") + 1).alias("day"), F.lit(-1).alias("change")),
    )))
    daily = edges.groupBy("equipo", "cyclist_id", "day").agg(F.sum("change").alias("change"))
    of_cyclist = Window.partitionBy("equipo", "cyclist_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stints_open = F.sum("change").over(of_cyclist)
    counted = daily.select("equipo", "day", "change", stints_open.alias("open"))
    riding = (F.col("open") > 0).cast("int") - (F.col("open") - F.col("change") > 0).cast("int")
    changes = counted.groupBy("equipo", "day").agg(F.sum(riding).alias("change")).where("change <> 0")
    of_team = Window.partitionBy("equipo").orderBy("day")
    spans = changes.select("equipo", "day", F.sum("change").over(of_team).alias("riders"), F.lead("day").over(of_team).alias("next"))
    return spans.where("riders > 0").select(
        "equipo", F.date_from_unix_date("day").alias("first_day"), F.date_from_unix_date(F.col("next") - 1).alias("last_day"), "riders"
    )


def cyclist_rejects(cyclists: DataFrame) -> DataFrame:
    """Cyclists missing a field the cyclist schema requires."""
    missing = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("nombre", "altura", "peso", "activo")])
    )
    return cyclists.select("cyclist_id", missing.alias("errors")).where(F.size("errors") > 0)


# Queries ---------------------------------------------------------------


def stint_epoch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stint's start and end dates as days since 1970-01-01 (null if impossible)."""
    return stint_days(read_table(spark, data_dir, STINTS)).select("stint_id", "fecha_inicio", "fecha_fin")


def cyclist_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cyclist with the ordered array of their kept team stints."""
    return nested_cyclists(read_table(spark, data_dir, CYCLISTS), read_table(spark, data_dir, STINTS))


def cyclist_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid cyclists under the registered cyclist schema, quarantine the
    others, and read the files back."""
    out = new_run_dir(spark, "cyclist-files")
    cyclists = read_table(spark, data_dir, CYCLISTS)
    text = schema_text(read_table(spark, data_dir, "schema_versions"), CYCLIST_SCHEMA_ID)
    cyclist_rejects(cyclists).write.mode("errorifexists").parquet(f"{out}/quarantine")
    nested = nested_cyclists(cyclists, read_table(spark, data_dir, STINTS))
    valid = nested.where(F.col("altura").isNotNull() & F.col("peso").isNotNull() & F.col("activo").isNotNull())
    write_avro(valid.select(*schema_field_names(text)), f"{out}/cyclists", schema_text=text)
    return read_avro(spark, f"{out}/cyclists")


def team_roster_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cyclists each team had over time, as unbroken spans of days with the same number."""
    return roster_timeline(read_table(spark, data_dir, CYCLISTS), read_table(spark, data_dir, STINTS))


# Reference SQL (DuckDB dialect, tables as views by name) ------------------

# Days since 1970 of each stint's start and end dates (null if impossible).
STINT_DAYS_SQL = """
select stint_id,
       (try(make_date(start_year, start_month, start_day)) - date '1970-01-01')::int as fecha_inicio,
       (try(make_date(end_year, end_month, end_day)) - date '1970-01-01')::int as fecha_fin
from (select distinct * from team_stints)
"""

_KEPT_STINTS_SQL = f"""
select s.cyclist_id, s.equipo, d.fecha_inicio, d.fecha_fin
from (select distinct * from team_stints) s join ({STINT_DAYS_SQL}) d using (stint_id)
where d.fecha_inicio is not null and d.fecha_fin is not null
"""

# One row per cyclist with the ordered array of kept stints.
CYCLIST_HISTORIES_SQL = f"""
select c.cyclist_id, c.nombre, c.altura, c.peso, c.activo, coalesce(c.emails, []::varchar[]) as emails,
       coalesce(h.trayectoria, []::struct(equipo varchar, fecha_inicio int, fecha_fin int)[]) as trayectoria,
       c.strava
from cyclists c
left join (
  select cyclist_id,
         list_transform(list_sort(list(struct_pack(fecha_inicio := fecha_inicio, fecha_fin := fecha_fin, equipo := equipo))),
                        lambda s: struct_pack(equipo := s.equipo, fecha_inicio := s.fecha_inicio, fecha_fin := s.fecha_fin))
           as trayectoria
  from ({_KEPT_STINTS_SQL}) group by cyclist_id
) h using (cyclist_id)
"""

# Cyclists the cyclist schema accepts, as written to its Avro files.
EXPORTED_CYCLISTS_SQL = f"""
select nombre, altura, peso, activo, emails, trayectoria, strava from ({CYCLIST_HISTORIES_SQL})
where altura is not null and peso is not null and activo is not null
"""

# Riders counted day by day, then joined into spans of equal numbers.
ROSTER_TIMELINE_SQL = f"""
with days as (
  select distinct equipo, cyclist_id, unnest(range(fecha_inicio, fecha_fin + 1)) as day
  from ({_KEPT_STINTS_SQL}) where fecha_inicio <= fecha_fin and cyclist_id in (select cyclist_id from cyclists)),
n as (select equipo, day, count(*) as riders from days group by all),
g as (select *, day - row_number() over (partition by equipo, riders order by day) as span from n)
select equipo, (date '1970-01-01' + min(day)::int)::date as first_day, (date '1970-01-01' + max(day)::int)::date as last_day, riders::bigint as riders
from g group by equipo, riders, span
"""
