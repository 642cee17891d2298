"""Customer forms: validate against schema versions, conform with defaults,
and export as Avro files; read Avro customer files under other versions.

Version 1 fields: first_name, last_name, age, height, weight, automated_email
(default true). Version 2 drops automated_email and adds phone_number
(nullable, default null) and email (default ``missing@example.com``).
A form is valid when first_name and last_name are strings, age is an integer
within 32 bits and height and weight are numbers; for version 1,
automated_email is absent or boolean; for version 2, phone_number is absent,
null or a string and email absent or a string. Unknown fields are ignored.
Defaults apply to absent fields only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json import (
    is_json_boolean,
    is_json_number,
    is_json_string,
    member,
    parse_json_object,
    raw_number,
    written_as_integer,
)
from keyflow.functions.text import concat_or_null_word
from keyflow.operators.repeats import split_repeats
from keyflow.session import materialize, new_run_dir, read_table
from keyflow.sources.avro_files import (
    nullable_union_schema,
    project_fields,
    read_avro,
    schema_field_names,
    write_avro,
)
from keyflow.sources.registry import schema_texts

FORMS = "customer_forms"
REGISTRY = "schema_versions"
# Registered schema id of each customer schema version.
VERSION_SCHEMA_IDS = {1: 1, 2: 2}
V1_FIELDS = ["first_name", "last_name", "age", "height", "weight", "automated_email"]
V2_FIELDS = ["first_name", "last_name", "age", "height", "weight", "phone_number", "email"]
ALL_FIELDS = ["first_name", "last_name", "age", "height", "weight", "automated_email", "phone_number", "email"]
# Defaults of the customer schemas for absent fields.
DEFAULT_AUTOMATED_EMAIL = True
DEFAULT_EMAIL = "missing@example.com"
_INT32 = (-(2**31), 2**31 - 1)


def _m(name: str) -> Column:
    return member(F.col("_obj"), name)


def checked_forms(forms: DataFrame, keep: Sequence[str] = ("form_id",)) -> DataFrame:
    """Every form with ``valid``, sorted ``errors``, the conformed fields and the columns to ``keep``."""
    staged = forms.select(*keep, "schema_version", F.col("payload").alias("_text"), parse_json_object(F.col("payload")).alias("_obj"))
    version = F.col("schema_version")
    v1, v2 = version == 1, version == 2

    def absent(n: str) -> Column:
        return _m(n).isNull()

    age = _m("age")
    age_ok = written_as_integer(raw_number(F.col("_text"), "age", age)) & F.try_variant_get(age, "$", "bigint").between(*_INT32)
    checks = {
        "first_name": ~F.coalesce(is_json_string(_m("first_name")), F.lit(False)),
        "last_name": ~F.coalesce(is_json_string(_m("last_name")), F.lit(False)),
        "age": ~F.coalesce(age_ok, F.lit(False)),
        "height": ~F.coalesce(is_json_number(_m("height")), F.lit(False)),
        "weight": ~F.coalesce(is_json_number(_m("weight")), F.lit(False)),
        "automated_email": v1 & ~(absent("automated_email") | F.coalesce(is_json_boolean(_m("automated_email")), F.lit(False))),
        "phone_number": v2
        & ~(
            absent("phone_number")
            | F.coalesce(F.is_variant_null(_m("phone_number")) | is_json_string(_m("phone_number")), F.lit(False))
        ),
        "email": v2 & ~(absent("email") | F.coalesce(is_json_string(_m("email")), F.lit(False))),
    }
    field_errors = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()])))
    errors = (
        F.when(version.isNull() | ~version.isin(*VERSION_SCHEMA_IDS), F.array(F.lit("schema_version")))
        .when(F.col("_obj").isNull(), F.array(F.lit("payload")))
        .otherwise(field_errors)
    )

    def text(n: str) -> Column:
        return F.try_variant_get(_m(n), "$", "string")

    return staged.select(
        *keep,
        "schema_version",
        errors.alias("errors"),
        text("first_name").alias("first_name"),
        text("last_name").alias("last_name"),
        F.try_variant_get(age, "$", "int").alias("age"),
        F.try_variant_get(_m("height"), "$", "double").cast("float").alias("height"),
        F.try_variant_get(_m("weight"), "$", "double").cast("float").alias("weight"),
        F.when(v1, F.coalesce(F.try_variant_get(_m("automated_email"), "$", "boolean"), F.lit(DEFAULT_AUTOMATED_EMAIL))).alias(
            "automated_email"
        ),
        F.when(v2, text("phone_number")).alias("phone_number"),
        F.when(v2, F.when(absent("email"), F.lit(DEFAULT_EMAIL)).otherwise(text("email"))).alias("email"),
    ).withColumn("valid", F.size("errors") == 0)


def valid_customers(forms: DataFrame, version: int | None = None) -> DataFrame:
    """Conformed valid forms: form_id, schema_version and all customer fields."""
    ok = checked_forms(forms).where("valid")
    if version is not None:
        ok = ok.where(F.col("schema_version") == version)
    return ok.select("form_id", "schema_version", *ALL_FIELDS)


def form_rejects(forms: DataFrame) -> DataFrame:
    return checked_forms(forms).where(~F.col("valid")).select("form_id", "schema_version", "errors")


def export_customer_files(spark: SparkSession, forms: DataFrame, registry: DataFrame, out: str) -> dict[int, str]:
    """Write valid forms as Avro files, one folder per schema version under
    that version's registered schema, and quarantine invalid forms.
    Returns the folder of each version."""
    schemas = schema_texts(registry, VERSION_SCHEMA_IDS.values())
    checked = materialize(checked_forms(forms), "checked-forms")
    checked.where(~F.col("valid")).select("form_id", "schema_version", "errors").write.mode("errorifexists").parquet(
        f"{out}/quarantine"
    )
    folders = {}
    for version, sid in VERSION_SCHEMA_IDS.items():
        text = schemas[sid]
        rows = checked.where(F.col("valid") & (F.col("schema_version") == version)).select(*schema_field_names(text))
        folders[version] = f"{out}/v{version}"
        write_avro(rows, folders[version], schema_text=text)
    return folders


def _forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORMS)


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY)


def _exported(spark: SparkSession, data_dir: str) -> dict[int, str]:
    registry = _registry(spark, data_dir)
    return export_customer_files(spark, _forms(spark, data_dir), registry, new_run_dir(spark, "customer-files"))


def resubmissions(forms: DataFrame) -> DataFrame:
    """Forms whose payload was submitted before: the form and the first one
    with the same text (earliest ``submitted_at``, then smallest ``form_id``).

    Only payloads that occur again, found by digest, are grouped; they are
    grouped and joined by their full text.
    """
    _, repeated = split_repeats(forms.select("form_id", "submitted_at", "payload"), ["payload"])
    first = repeated.groupBy("payload").agg(F.min_by("form_id", F.struct("submitted_at", "form_id")).alias("first_form_id"))
    again = repeated.join(first, "payload").where(F.col("form_id") != F.col("first_form_id"))
    return again.select("form_id", "first_form_id", "payload")


# Queries ---------------------------------------------------------------


def resubmitted_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form whose payload was already submitted under another form id, with the first one."""
    return resubmissions(_forms(spark, data_dir))


def form_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """form_id, valid and the sorted offending fields of every customer form."""
    return checked_forms(_forms(spark, data_dir)).select("form_id", "valid", "errors")


def conformed_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid forms shaped to their schema version with defaults for absent fields."""
    return valid_customers(_forms(spark, data_dir))


def customer_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, then read every written row back with its version."""
    folders = _exported(spark, data_dir)
    parts = [
        read_avro(spark, path).withColumn("schema_version", F.lit(v)) for v, path in sorted(folders.items())
    ]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return out.select("schema_version", *ALL_FIELDS)


def _v1_file(spark: SparkSession, data_dir: str, compression: str | None = None, level: int | None = None) -> str:
    registry = _registry(spark, data_dir)
    text = schema_texts(registry, [VERSION_SCHEMA_IDS[1]])[VERSION_SCHEMA_IDS[1]]
    path = new_run_dir(spark, "customers-v1")
    rows = valid_customers(_forms(spark, data_dir), 1).select(*V1_FIELDS)
    write_avro(rows, path, schema_text=text, compression=compression, deflate_level=level)
    return path


def avro_write_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid version-1 forms written as Avro files under the V1 schema, read back."""
    return read_avro(spark, _v1_file(spark, data_dir)).select(*V1_FIELDS)


def avro_write_v1_deflate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same, written with deflate compression at level 9."""
    return read_avro(spark, _v1_file(spark, data_dir, "deflate", 9)).select(*V1_FIELDS)


def avro_write_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip v2 names and phones with a schema derived from the table."""
    path = new_run_dir(spark, "customer-names")
    rows = valid_customers(_forms(spark, data_dir), 2).select("first_name", "last_name", "phone_number")
    write_avro(rows, path, record_name="CustomerName", namespace="keyflow.customers")
    return read_avro(spark, path)


def read_customers_any_version(spark: SparkSession, folders: list[str], schemas: list[str]) -> DataFrame:
    """Read customer files of several versions in one scan, each resolved by
    its own writer schema into a reader schema holding every field as a
    nullable union: fields a file's version lacks read as null."""
    return read_avro(spark, folders, nullable_union_schema(schemas)).select(*ALL_FIELDS)


def read_customers_as(spark: SparkSession, folder: str, reader_schema: str) -> DataFrame:
    """Read customer files as records of the declared reader schema: fields
    match by name, unknown ones drop, missing ones take the reader's defaults."""
    return read_avro(spark, folder, reader_schema).select(*schema_field_names(reader_schema))


def customer_fields(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Select customer fields by name from Avro files; a name the files'
    schema lacks reads as a null string."""
    return project_fields(read_avro(spark, folder), names)


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid version-2 display names: first, last and phone, a missing part as the word null."""
    v2 = valid_customers(_forms(spark, data_dir), 2)
    return v2.select("form_id", concat_or_null_word(F.col("first_name"), F.col("last_name"), F.col("phone_number")).alias("full_name"))


# Reference SQL (DuckDB dialect, tables as views by name) ------------------

# Forms whose payload an earlier form holds already.
RESUBMITTED_FORMS_SQL = """
select form_id, first_form_id, payload
from (select *, first_value(form_id) over (partition by payload order by submitted_at, form_id) as first_form_id from customer_forms)
where form_id <> first_form_id
"""

# Every form with its sorted error fields and conformed customer fields.
CHECKED_FORMS_SQL = r"""
with o as (
  select form_id, schema_version, payload,
         coalesce(case when json_valid(payload) then json_type(payload) = 'OBJECT' end, false) as is_obj
  from customer_forms
), m as (
  select *,
         case when is_obj then json_extract(payload, '$.first_name') end as fn,
         case when is_obj then json_extract(payload, '$.last_name') end as ln,
         case when is_obj then json_extract(payload, '$.age') end as ag,
         case when is_obj then json_extract(payload, '$.height') end as hg,
         case when is_obj then json_extract(payload, '$.weight') end as wg,
         case when is_obj then json_extract(payload, '$.automated_email') end as ae,
         case when is_obj then json_extract(payload, '$.phone_number') end as ph,
         case when is_obj then json_extract(payload, '$.email') end as em
  from o
), c as (
  select *,
    case when schema_version is null or schema_version not in (1, 2) then ['schema_version']
         when not is_obj then ['payload']
         else list_sort(list_filter([
           case when coalesce(json_type(fn), '') <> 'VARCHAR' then 'first_name' end,
           case when coalesce(json_type(ln), '') <> 'VARCHAR' then 'last_name' end,
           case when not (coalesce(json_type(ag), '') in ('BIGINT', 'UBIGINT')
                          and coalesce(try_cast(json_extract_string(ag, '$') as bigint) between -2147483648 and 2147483647, false))
                then 'age' end,
           case when coalesce(json_type(hg), '') not in ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') then 'height' end,
           case when coalesce(json_type(wg), '') not in ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') then 'weight' end,
           case when schema_version = 1 and ae is not null and json_type(ae) <> 'BOOLEAN' then 'automated_email' end,
           case when schema_version = 2 and ph is not null and json_type(ph) not in ('NULL', 'VARCHAR') then 'phone_number' end,
           case when schema_version = 2 and em is not null and json_type(em) <> 'VARCHAR' then 'email' end
         ], lambda x: x is not null)) end as errors
  from m
)
select form_id, schema_version, errors, len(errors) = 0 as valid,
       json_extract_string(fn, '$') as first_name,
       json_extract_string(ln, '$') as last_name,
       try_cast(json_extract_string(ag, '$') as int) as age,
       try_cast(json_extract_string(hg, '$') as double)::float as height,
       try_cast(json_extract_string(wg, '$') as double)::float as weight,
       case when schema_version = 1 then coalesce(try_cast(json_extract_string(ae, '$') as boolean), true) end as automated_email,
       case when schema_version = 2 and json_type(ph) = 'VARCHAR' then json_extract_string(ph, '$') end as phone_number,
       case when schema_version = 2 then coalesce(json_extract_string(em, '$'), 'missing@example.com') end as email
from c
"""

_VALID_FORMS_SQL = f"select * from ({CHECKED_FORMS_SQL}) where valid"

# form_id, valid and sorted errors of every form.
FORM_VALIDATION_SQL = f"select form_id, valid, errors from ({CHECKED_FORMS_SQL})"

# Valid forms conformed to their version with defaults.
CONFORMED_FORMS_SQL = f"""
select form_id, schema_version, first_name, last_name, age, height, weight, automated_email, phone_number, email
from ({_VALID_FORMS_SQL})
"""

# Rows of the per-version export, read back.
EXPORTED_CUSTOMERS_SQL = f"""
select schema_version, first_name, last_name, age, height, weight, automated_email, phone_number, email
from ({_VALID_FORMS_SQL})
"""

# Valid version-1 forms as V1 records.
V1_CUSTOMERS_SQL = f"""
select first_name, last_name, age, height, weight, automated_email from ({_VALID_FORMS_SQL}) where schema_version = 1
"""

# Valid version-2 names and phones.
V2_NAMES_SQL = f"""
select first_name, last_name, phone_number from ({_VALID_FORMS_SQL}) where schema_version = 2
"""

# Display names of valid version-2 customers.
DISPLAY_NAMES_SQL = f"""
select form_id, first_name || ' ' || last_name || ' ' || coalesce(phone_number, 'null') as full_name
from ({_VALID_FORMS_SQL}) where schema_version = 2
"""
