"""Patient records: fixed schema, validation, de-duplication and the current cohort.

Sites deliver record versions; a patient can have corrected later versions
and a record can arrive twice.  ``current_cohort`` keeps one version per
patient with a single hash aggregation (``max_by`` over the version order),
so no window has to sort a patient's history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.spec import STROKE, CohortSpec

PATIENT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("hypertension", T.IntegerType()),
    T.StructField("heart_disease", T.IntegerType()),
    T.StructField("ever_married", T.StringType()),
    T.StructField("work_type", T.StringType()),
    T.StructField("Residence_type", T.StringType()),
    T.StructField("avg_glucose_level", T.DoubleType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("smoking_status", T.StringType()),
    T.StructField("stroke", T.IntegerType()),
])

SITE_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("bed_count", T.IntegerType()),
    T.StructField("opened_at", T.TimestampType()),
])

# Order of record versions: later recorded_at, then later received_at, then larger record_id.
VERSION_ORDER = ("recorded_at", "received_at", "record_id")

# White space that is cut from the ends of a text, the no-break space included.
_EDGE_SPACE = " \t\n\x0b\f\r\u00a0"


# Text tokens that mean "missing" in delimited exports (compared after trimming, case-insensitive).
MISSING_TOKENS = ("", "n/a", "na", "nan", "null", "none")


def read_patients(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Patient records with the fixed schema, from Parquet or a headed CSV export.

    CSV columns are read as text; missing tokens become null and the rest are
    cast to the schema's types (a value that does not parse is null, never an
    error).  A single-table export with an ``id`` column and no version
    columns gets ``id`` as both patient and record id and null site and times,
    so the cohort jobs run on it unchanged.
    """
    if fmt != "csv":
        return spark.read.schema(PATIENT_SCHEMA).format(fmt).load(path)
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    present = set(raw.columns)
    aliases = {"patient_id": "id", "record_id": "id"}
    missing = F.array(*[F.lit(t) for t in MISSING_TOKENS])

    def column(field: T.StructField) -> Column:
        name = field.name if field.name in present else aliases.get(field.name)
        if name not in present:
            return F.lit(None).cast(field.dataType).alias(field.name)
        text = F.col(f"`{name}`")
        value = F.when(~F.array_contains(missing, F.lower(trimmed(text))), text)
        if isinstance(field.dataType, T.StringType):
            return value.alias(field.name)
        return trimmed(value).try_cast(field.dataType).alias(field.name)

    return raw.select(*[column(f) for f in PATIENT_SCHEMA.fields])


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SITE_SCHEMA).parquet(path)


def trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(_EDGE_SPACE))


def canonical(c: Column, levels: tuple[str, ...]) -> Column:
    """Canonical spelling of a category, null for missing tokens and unknown strings."""
    lookup = F.create_map(*[x for lv in levels for x in (F.lit(lv.lower()), F.lit(lv))])
    return F.try_element_at(lookup, F.lower(trimmed(c)))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def normalise(df: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """Canonical category spellings; NaN and missing tokens become null."""
    cols = []
    for name in df.columns:
        if name in spec.string_levels:
            cols.append(canonical(F.col(name), spec.string_levels[name]).alias(name))
        elif name in spec.numeric:
            cols.append(nan_to_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def validity(spec: CohortSpec = STROKE) -> Column:
    """True when a delivered record passes the input checks."""
    def flag_ok(c: str) -> Column:
        return F.col(c).isNull() | F.col(c).isin(0, 1)

    def positive_or_missing(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(c) | (F.col(c) > 0)

    checks = [
        F.col(spec.outcome).isin(0, 1),
        *[flag_ok(f) for f in spec.flags],
        F.col("age").isNull() | F.col("age").between(0, 120),
        positive_or_missing("avg_glucose_level"),
        positive_or_missing("bmi"),
        F.col("received_at") >= F.col("recorded_at"),
    ]
    return F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))


def distinct_records(patients: DataFrame) -> DataFrame:
    """One row per record_id: repeated deliveries are exact copies, so any copy will do.

    Rows without a record id (exports that carry none) are only collapsed when
    they are exact copies, so distinct versions are never lost; the whole-row
    key is built for those rows alone, in the same single pass.
    """
    whole_row = F.when(F.col("record_id").isNull(), F.to_json(F.struct(*[F.col(c) for c in patients.columns])))
    return patients.withColumn("_row", whole_row).dropDuplicates(["record_id", "_row"]).drop("_row")


def validated_records(patients: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    cols = [f.name for f in PATIENT_SCHEMA.fields]
    return distinct_records(patients.select(*cols)).withColumn("valid", validity(spec))


def current_cohort(patients: DataFrame, spec: CohortSpec = STROKE, columns: list[str] | None = None) -> DataFrame:
    """One current, normalised row per patient: the latest version wins.

    Repeated deliveries are identical, so they never change which version is
    latest; the aggregation keeps partial results map-side, so hot sites or
    patients with many versions do not concentrate work in one task.  Jobs that
    need few columns pass ``columns``: the version struct then carries only
    those, so the Parquet scan reads only them and the version keys.
    """
    keep = ["record_id", spec.site_col, "recorded_at", *spec.features, spec.outcome]
    if columns is not None:
        keep = [c for c in keep if c in columns]
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    latest = patients.groupBy(spec.id_col).agg(
        F.max_by(F.struct(*[F.col(c) for c in keep]), order).alias("_v")
    )
    flat = latest.select(spec.id_col, *[F.col(f"_v.{c}").alias(c) for c in keep])
    return normalise(flat, spec).select(spec.id_col, *keep)


def first_and_current(patients: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """Per patient: number of versions and the first and current normalised versions."""
    keep = ["record_id", *spec.features, spec.outcome]
    norm = normalise(patients.select(spec.id_col, *VERSION_ORDER, *[c for c in keep if c != "record_id"]), spec)
    row = F.struct(*[F.col(c) for c in keep])
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return norm.groupBy(spec.id_col).agg(
        F.count_distinct("record_id").alias("versions"),
        F.max_by(row, order).alias("current"),
        F.min_by(row, order).alias("first"),
    )


def record_corrections(patients: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """Patients with more than one version and what changed from the first to the current."""
    fc = first_and_current(patients, spec).where(F.col("versions") > 1)
    compared = sorted([*spec.features, spec.outcome])
    changed = F.filter(
        F.array(*[F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"current.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return fc.select(
        spec.id_col,
        F.col("versions").cast("bigint").alias("versions"),
        changed.alias("changed_columns"),
        (~F.col(f"first.{spec.outcome}").eqNullSafe(F.col(f"current.{spec.outcome}"))).alias("outcome_changed"),
    )


def misspelled(spec: CohortSpec = STROKE) -> Column:
    """A category present, not a missing token, not canonical, but canonical after trim and case folding."""
    tests = []
    for name, levels in spec.string_levels.items():
        c = F.col(name)
        canon = canonical(c, levels)
        missing_token = F.lower(trimmed(c)).isin(*[t.lower() for t in spec.missing_tokens])
        tests.append(c.isNotNull() & ~missing_token & canon.isNotNull() & (canon != c))
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def site_data_quality(patients: DataFrame, sites: DataFrame, late_days: int = 30, spec: CohortSpec = STROKE) -> DataFrame:
    """Per reporting site: repeated, late, invalid and misspelled deliveries."""
    delivered = patients.groupBy(spec.site_col).agg(F.count(F.lit(1)).alias("records"))
    late = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) > F.lit(late_days * 86_400_000_000)
    distinct_rows = patients.distinct()
    per_site = distinct_rows.groupBy(spec.site_col).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(late).alias("late"),
        F.count_if(~validity(spec)).alias("invalid"),
        F.count_if(misspelled(spec)).alias("misspelled"),
    )
    site_names = sites.select(spec.site_col, "site_name", F.lit(True).alias("_known"))
    return (
        delivered.join(per_site, spec.site_col)
        .join(site_names, spec.site_col, "left")
        .select(
            spec.site_col,
            "site_name",
            F.coalesce("_known", F.lit(False)).alias("known_site"),
            F.col("records").cast("bigint"),
            (F.col("records") - F.col("_distinct")).cast("bigint").alias("repeated"),
            F.col("late").cast("bigint"),
            F.col("invalid").cast("bigint"),
            F.col("misspelled").cast("bigint"),
        )
    )
