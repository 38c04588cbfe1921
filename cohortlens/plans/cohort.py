"""Jobs over delivered records and the current cohort.

Each function takes a Spark session and a data folder and returns the job's
result as a DataFrame.  Jobs that must leave tables behind write them under
a fresh output folder (see ``cohortlens.storage``) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.stats import agresti_coull
from cohortlens.operators import describe, quality, transforms
from cohortlens.operators.counts import level_counts
from cohortlens.plans import tables
from cohortlens.sources import patients as patient_source
from cohortlens.spec import STROKE, CohortSpec
from cohortlens.storage import new_output_dir, small_side, write_and_reload, write_table

# Named profiles checked by the joint risk job when none are given.
DEFAULT_PROFILES = {
    "all_patients": {},
    "older_hypertensive": {"age": (60.0, 120.0), "hypertension": 1},
    "older_heart_disease": {"age": (60.0, 120.0), "heart_disease": 1},
    "high_glucose_smoker": {"avg_glucose_level": (150.0, 1000.0), "smoking_status": "smokes"},
    "young_never_smoked": {"age": (0.0, 40.0), "smoking_status": "never smoked"},
    "obese_married_urban": {"bmi": (30.0, 200.0), "ever_married": "Yes", "Residence_type": "Urban"},
    "self_employed_women": {"gender": "Female", "work_type": "Self-employed"},
}

# Profile kept by the filter job when none is given.
DEFAULT_PROFILE = {"gender": "Male", "age": (45.0, 75.0), "hypertension": 1}

COHORT_COLUMNS = ["patient_id", "site_id", *STROKE.features, STROKE.outcome]


def ingest_patient_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read delivered records with the fixed schema, keep one row per record_id, validate,
    write the record table and the quarantine of invalid rows, and return the record table."""
    out_dir = out_dir or new_output_dir(spark, "records")
    records = patient_source.validated_records(tables.patients(spark, data_dir))
    stored = write_and_reload(records, f"{out_dir}/records")
    write_table(stored.where(~F.col("valid")), f"{out_dir}/quarantine")
    return stored


def build_current_cohort(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the delivered records into the current-state table in ``state_dir`` and return the cohort that it holds.

    Other jobs read that table once the Spark setting ``cohortlens.cohort.table`` names its folder.
    """
    state = tables.cohort_state(state_dir or new_output_dir(spark, "current_cohort"))
    state.update(tables.patients(spark, data_dir))
    return tables.cohort_from_state(state.read(spark))


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_source.record_corrections(tables.patients(spark, data_dir))


def site_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_source.site_data_quality(tables.patients(spark, data_dir), tables.sites(spark, data_dir))


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.cohort_overview(tables.cohort(spark, data_dir, columns=[STROKE.outcome]), STROKE)


def feature_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.feature_domains(tables.cohort(spark, data_dir), STROKE)


def contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = level_counts(tables.cohort(spark, data_dir), STROKE)
    return describe.contingency(levels).drop("sort_key")


def outcome_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.outcome_share(level_counts(tables.cohort(spark, data_dir), STROKE))


def histogram(spark: SparkSession, data_dir: str, column: str = "age", bins: int = 30, by_outcome: bool = True) -> DataFrame:
    return describe.histogram(tables.cohort(spark, data_dir, columns=[column, STROKE.outcome]), STROKE, column, bins, by_outcome)


def box_stats(spark: SparkSession, data_dir: str, column: str = "age") -> DataFrame:
    return describe.box_stats(tables.cohort(spark, data_dir, columns=[column, STROKE.outcome]), STROKE, column)


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.group_summary(tables.cohort(spark, data_dir, columns=[*STROKE.numeric, STROKE.outcome]), STROKE)


def joint_risk(spark: SparkSession, data_dir: str, profiles: dict | None = None) -> DataFrame:
    return describe.joint_risk(tables.cohort(spark, data_dir), STROKE, profiles or DEFAULT_PROFILES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.correlation_matrix(tables.cohort(spark, data_dir), STROKE)


def outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = describe.correlation_matrix(tables.cohort(spark, data_dir), STROKE, pairs_with=STROKE.outcome)
    return describe.outcome_correlations(matrix, STROKE)


def filter_profile(spark: SparkSession, data_dir: str, profile: dict | None = None) -> DataFrame:
    profile = DEFAULT_PROFILE if profile is None else profile
    return transforms.filter_profile(tables.cohort(spark, data_dir), profile, STROKE).select(*COHORT_COLUMNS)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = transforms.ordinal_encode(tables.cohort(spark, data_dir), STROKE)
    return coded.select("patient_id", *STROKE.features, STROKE.outcome)


def site_mean_codes(cohort: DataFrame, spec: CohortSpec = STROKE) -> DataFrame:
    """Per patient: the mean code of each string category over the patient's site."""
    coded = transforms.ordinal_encode(cohort, spec)
    cats = list(spec.string_levels)
    means = coded.groupBy(spec.site_col).agg(*[F.avg(c).alias(c) for c in cats])
    return coded.select(spec.id_col, spec.site_col, spec.outcome).join(small_side(means), spec.site_col, "left").drop(spec.site_col)


def ordinal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode fractional site-mean codes back to labels, and label the outcome."""
    decoded = transforms.ordinal_decode(site_mean_codes(tables.cohort(spark, data_dir)), STROKE)
    return decoded.select("patient_id", *STROKE.string_levels, "outcome_label")


def bin_fixed_width(spark: SparkSession, data_dir: str, column: str = "age", width: float | None = None) -> DataFrame:
    width = STROKE.widths[column] if width is None else width
    return transforms.bin_fixed_width(tables.cohort(spark, data_dir, columns=[column]), column, width, "patient_id")


def iqr_fences(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    return quality.iqr_fences(tables.cohort(spark, data_dir, columns=list(STROKE.numeric)), STROKE.numeric, k)


def flagged_cohort(cohort: DataFrame, k: float = 1.5, spec: CohortSpec = STROKE) -> DataFrame:
    fences = quality.iqr_fences(cohort, spec.numeric, k)
    return quality.flag_outliers(cohort, spec.outlier_flags, fences)


def flag_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    flagged = flagged_cohort(tables.cohort(spark, data_dir, columns=list(STROKE.numeric)), k)
    return flagged.select("patient_id", *STROKE.outlier_flags.values(), "any_outlier")


def outlier_summary(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    flagged = flagged_cohort(tables.cohort(spark, data_dir, columns=list(STROKE.numeric)), k)
    return quality.outlier_summary(flagged, STROKE.outlier_flags)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_profile(tables.cohort(spark, data_dir), [*STROKE.features, STROKE.outcome])


def utc_month(ts) -> F.Column:
    """First day of the UTC month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def approx_patients_per_site(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Sketch-based distinct patients and record versions per site and month of recording."""
    p = tables.patients(spark, data_dir)
    return p.groupBy("site_id", utc_month(F.col("recorded_at")).alias("month")).agg(
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("patients"),
        F.approx_count_distinct("record_id", rsd).cast("bigint").alias("records"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each numeric feature per site from a mergeable quantile sketch."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    c = tables.cohort(spark, data_dir, columns=["site_id", *STROKE.numeric])
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in STROKE.numeric]
    long = c.select("site_id", F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    agg = long.groupBy("site_id", "feature").agg(
        F.percentile_approx("value", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "site_id", "feature", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))),
        F.col("n").cast("bigint"),
    ).select("site_id", "feature", "q", "value", "n")


def region_risk_profile(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Event rate and main risk factors per region of the reporting hospitals."""
    c = tables.cohort(spark, data_dir, columns=["site_id", "age", "hypertension", "smoking_status", "stroke"])
    # sites is a fixed lookup table of hospitals, so it is broadcast.
    s = F.broadcast(tables.sites(spark, data_dir).select("site_id", "region"))
    joined = c.join(s, "site_id", "left").withColumn("region", F.coalesce("region", F.lit("unknown")))
    smoke = F.col("smoking_status")
    agg = joined.groupBy("region").agg(
        F.count_distinct("site_id").alias("sites"),
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("stroke") == 1).alias("events"),
        F.avg("age").alias("mean_age"),
        (100.0 * F.avg("hypertension")).alias("pct_hypertension"),
        (100.0 * F.avg(F.when(smoke.isNotNull(), (smoke == "smokes").cast("double")))).alias("pct_smokes"),
    )
    lower, upper = agresti_coull(F.col("events"), F.col("patients"), alpha)
    return agg.select(
        "region", F.col("sites").cast("bigint"), F.col("patients").cast("bigint"), F.col("events").cast("bigint"),
        (F.col("events") / F.col("patients")).alias("rate"), lower.alias("ci_lower"), upper.alias("ci_upper"),
        "mean_age", "pct_hypertension", "pct_smokes",
    )


# Reference statements in DuckDB SQL over the raw tables, used to test the jobs above.
def _with_cohort(body: str) -> str:
    """Prefix the current-cohort CTE; a body starting with ',' adds further CTEs."""
    return f"WITH {tables.CURRENT_COHORT_SQL}{body}" if body.lstrip().startswith(",") else f"WITH {tables.CURRENT_COHORT_SQL}\n{body}"


BUILD_CURRENT_COHORT_SQL = _with_cohort(
    "SELECT patient_id, record_id, site_id, recorded_at, gender, age, hypertension, heart_disease, ever_married, "
    "work_type, Residence_type, avg_glucose_level, bmi, smoking_status, stroke FROM current_cohort"
)

COHORT_OVERVIEW_SQL = _with_cohort("""
SELECT count(*)::BIGINT AS patients, sum(CASE WHEN stroke = 1 THEN 1 ELSE 0 END)::BIGINT AS events,
       sum(CASE WHEN stroke = 0 THEN 1 ELSE 0 END)::BIGINT AS non_events,
       sum(CASE WHEN stroke = 1 THEN 1 ELSE 0 END) / count(*) AS prevalence
FROM current_cohort""")

_LEVELS_SQL = """
levels AS (
  SELECT 'gender' AS feature, gender AS level, stroke FROM current_cohort WHERE gender IS NOT NULL
  UNION ALL SELECT 'hypertension', CAST(hypertension AS VARCHAR), stroke FROM current_cohort WHERE hypertension IS NOT NULL
  UNION ALL SELECT 'heart_disease', CAST(heart_disease AS VARCHAR), stroke FROM current_cohort WHERE heart_disease IS NOT NULL
  UNION ALL SELECT 'ever_married', ever_married, stroke FROM current_cohort WHERE ever_married IS NOT NULL
  UNION ALL SELECT 'work_type', work_type, stroke FROM current_cohort WHERE work_type IS NOT NULL
  UNION ALL SELECT 'Residence_type', Residence_type, stroke FROM current_cohort WHERE Residence_type IS NOT NULL
  UNION ALL SELECT 'smoking_status', smoking_status, stroke FROM current_cohort WHERE smoking_status IS NOT NULL
),
counts AS (
  SELECT feature, level, sum(CASE WHEN stroke = 0 THEN 1 ELSE 0 END)::BIGINT AS n0,
         sum(CASE WHEN stroke = 1 THEN 1 ELSE 0 END)::BIGINT AS n1
  FROM levels GROUP BY feature, level
)"""

CONTINGENCY_SQL = f"WITH {tables.CURRENT_COHORT_SQL},{_LEVELS_SQL}" + """
SELECT feature, level, n0, n1,
       CASE WHEN sum(n0) OVER (PARTITION BY feature) = 0 THEN NULL ELSE 100.0 * n0 / sum(n0) OVER (PARTITION BY feature) END AS pct_of_non_events,
       CASE WHEN sum(n1) OVER (PARTITION BY feature) = 0 THEN NULL ELSE 100.0 * n1 / sum(n1) OVER (PARTITION BY feature) END AS pct_of_events
FROM counts"""

OUTCOME_SHARE_SQL = f"WITH {tables.CURRENT_COHORT_SQL},{_LEVELS_SQL}" + """
SELECT feature, level, outcome, n, 100.0 * n / (n0 + n1) AS pct FROM (
  SELECT feature, level, 0 AS outcome, n0 AS n, n0, n1 FROM counts
  UNION ALL SELECT feature, level, 1, n1, n0, n1 FROM counts
) WHERE n > 0"""

GROUP_SUMMARY_SQL = _with_cohort("""
SELECT feature, outcome, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS sd,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
FROM (
  SELECT 'age' AS feature, stroke AS outcome, age AS v FROM current_cohort
  UNION ALL SELECT 'avg_glucose_level', stroke, avg_glucose_level FROM current_cohort
  UNION ALL SELECT 'bmi', stroke, bmi FROM current_cohort
) WHERE v IS NOT NULL GROUP BY feature, outcome""")

IQR_FENCES_SQL = _with_cohort("""
SELECT "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM (
  SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (
    SELECT 'age' AS "column", age AS v FROM current_cohort
    UNION ALL SELECT 'avg_glucose_level', avg_glucose_level FROM current_cohort
    UNION ALL SELECT 'bmi', bmi FROM current_cohort
  ) WHERE v IS NOT NULL GROUP BY "column")""")

_FENCES_SQL = """
fences AS (
  SELECT quantile_cont(age, 0.25) AS a1, quantile_cont(age, 0.75) AS a3,
         quantile_cont(avg_glucose_level, 0.25) AS g1, quantile_cont(avg_glucose_level, 0.75) AS g3,
         quantile_cont(bmi, 0.25) AS b1, quantile_cont(bmi, 0.75) AS b3
  FROM current_cohort
),
flagged AS (
  SELECT c.*,
    coalesce(age < a1 - 1.5 * (a3 - a1) OR age > a3 + 1.5 * (a3 - a1), false) AS age_outlier,
    coalesce(avg_glucose_level < g1 - 1.5 * (g3 - g1) OR avg_glucose_level > g3 + 1.5 * (g3 - g1), false) AS glucose_outlier,
    coalesce(bmi < b1 - 1.5 * (b3 - b1) OR bmi > b3 + 1.5 * (b3 - b1), false) AS bmi_outlier
  FROM current_cohort c, fences
)"""

FLAG_OUTLIERS_SQL = f"WITH {tables.CURRENT_COHORT_SQL},{_FENCES_SQL}" + """
SELECT patient_id, age_outlier, glucose_outlier, bmi_outlier, (age_outlier OR glucose_outlier OR bmi_outlier) AS any_outlier
FROM flagged"""

OUTLIER_SUMMARY_SQL = f"WITH {tables.CURRENT_COHORT_SQL},{_FENCES_SQL}" + """
SELECT * FROM (
  SELECT 'age' AS "column", count(*) FILTER (WHERE age_outlier)::BIGINT AS count,
         100.0 * count(*) FILTER (WHERE age_outlier) / count(*) AS pct,
         min(age) FILTER (WHERE age_outlier) AS min_value, max(age) FILTER (WHERE age_outlier) AS max_value FROM flagged
  UNION ALL
  SELECT 'avg_glucose_level', count(*) FILTER (WHERE glucose_outlier)::BIGINT, 100.0 * count(*) FILTER (WHERE glucose_outlier) / count(*),
         min(avg_glucose_level) FILTER (WHERE glucose_outlier), max(avg_glucose_level) FILTER (WHERE glucose_outlier) FROM flagged
  UNION ALL
  SELECT 'bmi', count(*) FILTER (WHERE bmi_outlier)::BIGINT, 100.0 * count(*) FILTER (WHERE bmi_outlier) / count(*),
         min(bmi) FILTER (WHERE bmi_outlier), max(bmi) FILTER (WHERE bmi_outlier) FROM flagged
  UNION ALL
  SELECT 'any', count(*) FILTER (WHERE age_outlier OR glucose_outlier OR bmi_outlier)::BIGINT,
         100.0 * count(*) FILTER (WHERE age_outlier OR glucose_outlier OR bmi_outlier) / count(*), NULL::DOUBLE, NULL::DOUBLE FROM flagged
)"""

MISSING_PROFILE_SQL = _with_cohort(""", m AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE age IS NULL) AS age,
    count(*) FILTER (WHERE hypertension IS NULL) AS hypertension, count(*) FILTER (WHERE heart_disease IS NULL) AS heart_disease,
    count(*) FILTER (WHERE ever_married IS NULL) AS ever_married, count(*) FILTER (WHERE work_type IS NULL) AS work_type,
    count(*) FILTER (WHERE Residence_type IS NULL) AS Residence_type,
    count(*) FILTER (WHERE avg_glucose_level IS NULL) AS avg_glucose_level, count(*) FILTER (WHERE bmi IS NULL) AS bmi,
    count(*) FILTER (WHERE smoking_status IS NULL) AS smoking_status, count(*) FILTER (WHERE stroke IS NULL) AS stroke
  FROM current_cohort)
SELECT "column", missing::BIGINT AS missing, 100.0 * missing / den AS pct FROM (
  SELECT 'gender' AS "column", gender AS missing, n AS den FROM m UNION ALL SELECT 'age', age, n FROM m
  UNION ALL SELECT 'hypertension', hypertension, n FROM m UNION ALL SELECT 'heart_disease', heart_disease, n FROM m
  UNION ALL SELECT 'ever_married', ever_married, n FROM m UNION ALL SELECT 'work_type', work_type, n FROM m
  UNION ALL SELECT 'Residence_type', Residence_type, n FROM m UNION ALL SELECT 'avg_glucose_level', avg_glucose_level, n FROM m
  UNION ALL SELECT 'bmi', bmi, n FROM m UNION ALL SELECT 'smoking_status', smoking_status, n FROM m
  UNION ALL SELECT 'stroke', stroke, n FROM m
  UNION ALL SELECT 'total', gender + age + hypertension + heart_disease + ever_married + work_type + Residence_type
      + avg_glucose_level + bmi + smoking_status + stroke, n * 11 FROM m
)""")

_ORDINAL_SELECT = """
SELECT patient_id,
  CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 WHEN 'Other' THEN 2 END AS gender, age, hypertension, heart_disease,
  CASE ever_married WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS ever_married,
  CASE work_type WHEN 'children' THEN 0 WHEN 'Never_worked' THEN 1 WHEN 'Govt_job' THEN 2 WHEN 'Private' THEN 3
                 WHEN 'Self-employed' THEN 4 END AS work_type,
  CASE Residence_type WHEN 'Rural' THEN 0 WHEN 'Urban' THEN 1 END AS Residence_type, avg_glucose_level, bmi,
  CASE smoking_status WHEN 'never smoked' THEN 0 WHEN 'formerly smoked' THEN 1 WHEN 'smokes' THEN 2 END AS smoking_status,
  stroke
FROM current_cohort"""
ORDINAL_ENCODE_SQL = _with_cohort(_ORDINAL_SELECT)

BIN_FIXED_WIDTH_AGE_SQL = _with_cohort("""
SELECT patient_id, age AS value, k * 10.0 AS bin_lo, (k + 1) * 10.0 AS bin_hi,
       CAST(CAST(round(k * 10.0) AS BIGINT) AS VARCHAR) || '–' || CAST(CAST(round((k + 1) * 10.0) AS BIGINT) AS VARCHAR) AS label
FROM (
  SELECT patient_id, age, greatest(CAST(ceil(age / 10.0) AS BIGINT) - 1,
                                   (SELECT CAST(floor(min(age) / 10.0) AS BIGINT) FROM current_cohort)) AS k
  FROM current_cohort WHERE age IS NOT NULL)""")

FILTER_PROFILE_SQL = _with_cohort("""
SELECT patient_id, site_id, gender, age, hypertension, heart_disease, ever_married, work_type, Residence_type,
       avg_glucose_level, bmi, smoking_status, stroke
FROM current_cohort WHERE gender = 'Male' AND age BETWEEN 45 AND 75 AND hypertension = 1""")

JOINT_RISK_SQL = _with_cohort(""", p AS (
  SELECT 'all_patients' AS profile, true AS m, stroke FROM current_cohort
  UNION ALL SELECT 'older_hypertensive', coalesce(age BETWEEN 60 AND 120 AND hypertension = 1, false), stroke FROM current_cohort
  UNION ALL SELECT 'older_heart_disease', coalesce(age BETWEEN 60 AND 120 AND heart_disease = 1, false), stroke FROM current_cohort
  UNION ALL SELECT 'high_glucose_smoker', coalesce(avg_glucose_level BETWEEN 150 AND 1000 AND smoking_status = 'smokes', false), stroke FROM current_cohort
  UNION ALL SELECT 'young_never_smoked', coalesce(age BETWEEN 0 AND 40 AND smoking_status = 'never smoked', false), stroke FROM current_cohort
  UNION ALL SELECT 'obese_married_urban', coalesce(bmi BETWEEN 30 AND 200 AND ever_married = 'Yes' AND Residence_type = 'Urban', false), stroke FROM current_cohort
  UNION ALL SELECT 'self_employed_women', coalesce(gender = 'Female' AND work_type = 'Self-employed', false), stroke FROM current_cohort
), overall AS (SELECT avg(stroke::DOUBLE) AS p0 FROM current_cohort),
agg AS (SELECT profile, count(*) FILTER (WHERE m)::BIGINT AS n, count(*) FILTER (WHERE m AND stroke = 1)::BIGINT AS events
        FROM p GROUP BY profile)
SELECT profile, n, events, CASE WHEN n = 0 THEN 0.0 ELSE events / n END AS rate,
       100.0 * (CASE WHEN n = 0 THEN 0.0 ELSE events / n END - p0) AS gap_points, n < 30 AS small
FROM agg, overall""")

REGION_RISK_PROFILE_SQL = _with_cohort(""", r AS (
  SELECT coalesce(s.region, 'unknown') AS region, count(DISTINCT c.site_id)::BIGINT AS sites, count(*)::BIGINT AS patients,
         sum(CASE WHEN stroke = 1 THEN 1 ELSE 0 END)::BIGINT AS events,
         avg(age) AS mean_age, 100.0 * avg(hypertension) AS pct_hypertension,
         100.0 * avg(CASE WHEN smoking_status IS NULL THEN NULL WHEN smoking_status = 'smokes' THEN 1.0 ELSE 0.0 END) AS pct_smokes
  FROM current_cohort c LEFT JOIN sites s ON c.site_id = s.site_id
  GROUP BY 1
), z AS (SELECT 1.959963984540054 AS z),
t AS (SELECT r.*, patients + z * z AS nt, (events + z * z / 2) / (patients + z * z) AS pt, z FROM r, z)
SELECT region, sites, patients, events, events / patients AS rate,
       greatest(0.0, pt - z * sqrt(pt * (1 - pt) / nt)) AS ci_lower, least(1.0, pt + z * sqrt(pt * (1 - pt) / nt)) AS ci_upper,
       mean_age, pct_hypertension, pct_smokes
FROM t""")


def _correlation_sql(pairs_with: str | None = None) -> str:
    names = [*STROKE.features, STROKE.outcome]
    parts = []
    for x in names:
        for y in names:
            if pairs_with and y != pairs_with:
                continue
            n = f"count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
            if x == y:
                r = f"CASE WHEN {n} >= 2 AND var_pop({x}) > 0 THEN 1.0 END"
            else:
                c = f"corr({y}, {x})"
                r = f"CASE WHEN {n} >= 2 AND NOT isnan({c}) THEN greatest(-1.0, least(1.0, {c})) END"
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {n}::BIGINT AS n, {r} AS r FROM coded")
    return _with_cohort(f", coded AS ({_ORDINAL_SELECT})\n" + "\nUNION ALL\n".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql()
