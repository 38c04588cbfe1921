"""Loading the cohort's tables from a data folder holding ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import ship_library
from cohortlens.sources.patients import PATIENT_SCHEMA, VERSION_ORDER, current_cohort, normalise, read_patients, read_sites
from cohortlens.sources.state_table import StateTable, latest_by_key
from cohortlens.spec import STROKE, CohortSpec

#: A Spark setting that names the folder of a current-state table; jobs then read the cohort from it, not from all deliveries.
STATE_CONF = "cohortlens.cohort.table"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_library(spark)
    return read_patients(spark, table_path(data_dir, "patients"))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sites(spark, table_path(data_dir, "sites"))


def cohort_state(path: str) -> StateTable:
    """The table of each patient's latest record, kept in folder ``path``."""
    return StateTable(path, PATIENT_SCHEMA, (STROKE.id_col,), VERSION_ORDER)


def cohort_from_state(records: DataFrame, spec: CohortSpec = STROKE, columns: list[str] | None = None) -> DataFrame:
    """The current cohort from one latest record per patient."""
    keep = ["record_id", spec.site_col, "recorded_at", *spec.features, spec.outcome]
    return normalise(records.select(spec.id_col, *[c for c in keep if columns is None or c in columns]), spec)


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest record as delivered, from the current-state table where one is set."""
    ship_library(spark)
    if state := spark.conf.get(STATE_CONF, None):
        return cohort_state(state).read(spark)
    return latest_by_key(patients(spark, data_dir), [STROKE.id_col], VERSION_ORDER)


def cohort(spark: SparkSession, data_dir: str, spec: CohortSpec = STROKE, columns: list[str] | None = None) -> DataFrame:
    """The current cohort: one latest, normalised version per patient (optionally only some columns)."""
    ship_library(spark)
    if state := spark.conf.get(STATE_CONF, None):
        return cohort_from_state(cohort_state(state).read(spark), spec, columns)
    return current_cohort(patients(spark, data_dir), spec, columns)


def table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    ship_library(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _canon_sql(col: str, levels: tuple[str, ...]) -> str:
    trimmed = rf"lower(regexp_replace({col}, '^[ \t\n\x0B\f\r\x{{00A0}}]+|[ \t\n\x0B\f\r\x{{00A0}}]+$', '', 'g'))"
    cases = " ".join(f"WHEN '{lv.lower()}' THEN '{lv}'" for lv in levels)
    return f"CASE {trimmed} {cases} END AS {col}"


def _num_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


# DuckDB statement of the current cohort: latest version per patient, normalised categories, NaN as NULL.
CURRENT_COHORT_SQL = f"""
current_cohort AS (
  SELECT patient_id, record_id, site_id, recorded_at,
    {_canon_sql('gender', STROKE.string_levels['gender'])},
    {_num_sql('age')}, hypertension, heart_disease,
    {_canon_sql('ever_married', STROKE.string_levels['ever_married'])},
    {_canon_sql('work_type', STROKE.string_levels['work_type'])},
    {_canon_sql('Residence_type', STROKE.string_levels['Residence_type'])},
    {_num_sql('avg_glucose_level')}, {_num_sql('bmi')},
    {_canon_sql('smoking_status', STROKE.string_levels['smoking_status'])},
    stroke
  FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC, received_at DESC, record_id DESC) = 1
)"""
