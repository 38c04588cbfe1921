"""Reading patient records from headed CSV exports."""

from __future__ import annotations

from cohortlens.sources.patients import PATIENT_SCHEMA, current_cohort, read_patients
from cohortlens.storage import write_table

# Invented for this test: an export with an id column, "N/A" and blank missing values, padded and
# mis-cased categories, and a number that cannot be read.
BARE_CSV = """id,gender,age,hypertension,heart_disease,ever_married,work_type,Residence_type,avg_glucose_level,bmi,smoking_status,stroke
101,Male,40,0,1,Yes,Private,Urban,100.5,20.5,formerly smoked,1
102,Female,41,0,0,Yes,Self-employed,Rural,101.5,N/A,never smoked,1
103, male ,42,0,1,yes,Private,Rural,102.5,21.5,never smoked,1
104,Female,,0,0,Yes,Private,Urban,103.5,22.5,smokes,1
105,Female,43,1,0,Yes,Self-employed,Rural,104.5,24,NA,0
106,Male,44,0,0,Yes,Private,Urban,abc,23.5,Unknown,0
"""


def test_bare_csv_export_reads_with_missing_values(spark, tmp_path):
    path = tmp_path / "stroke.csv"
    path.write_text(BARE_CSV)
    df = read_patients(spark, str(path), fmt="csv")
    assert df.schema == PATIENT_SCHEMA
    rows = {r["patient_id"]: r for r in df.collect()}
    assert len(rows) == 6
    assert rows[101]["record_id"] == 101 and rows[101]["site_id"] is None
    assert rows[102]["bmi"] is None
    assert rows[104]["age"] is None
    assert rows[106]["avg_glucose_level"] is None
    assert rows[105]["smoking_status"] is None
    assert rows[105]["bmi"] == 24.0
    cohort = {r["patient_id"]: r for r in current_cohort(df).collect()}
    assert len(cohort) == 6
    assert cohort[103]["gender"] == "Male" and cohort[103]["ever_married"] == "Yes"


def test_csv_round_trip_keeps_the_current_cohort(spark, data_root, tmp_path):
    parquet = read_patients(spark, f"{data_root}/sf0.001/patients.parquet")
    out = str(tmp_path / "patients_csv")
    write_table(parquet, out, fmt="csv")
    back = read_patients(spark, out, fmt="csv")
    assert back.count() == parquet.count()
    want = current_cohort(parquet)
    got = current_cohort(back)
    assert want.exceptAll(got).count() == 0
    assert got.exceptAll(want).count() == 0


def test_records_without_record_ids_keep_distinct_versions(spark, tmp_path):
    from cohortlens.sources.patients import validated_records

    # Made-up export with patient ids but no record ids: two versions of one patient and an exact copy.
    path = tmp_path / "versions.csv"
    path.write_text(
        "patient_id,gender,age,stroke\n"
        "7,Male,50,0\n"
        "7,Male,51,1\n"
        "7,Male,51,1\n"
        "8,Female,,0\n"
    )
    rows = validated_records(read_patients(spark, str(path), fmt="csv")).collect()
    assert sorted((r["patient_id"], r["age"]) for r in rows) == [(7, 50.0), (7, 51.0), (8, None)]
