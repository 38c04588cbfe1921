"""Cohort jobs against their DuckDB reference statements, on the smallest and the odd data."""

from __future__ import annotations

import pandas as pd
import pytest

from cohortlens.plans import cohort
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    (cohort.build_current_cohort, cohort.BUILD_CURRENT_COHORT_SQL, ["patient_id"]),
    (cohort.cohort_overview, cohort.COHORT_OVERVIEW_SQL, ["patients"]),
    (cohort.contingency, cohort.CONTINGENCY_SQL, ["feature", "level"]),
    (cohort.outcome_share, cohort.OUTCOME_SHARE_SQL, ["feature", "level", "outcome"]),
    (cohort.group_summary, cohort.GROUP_SUMMARY_SQL, ["feature", "outcome"]),
    (cohort.iqr_fences, cohort.IQR_FENCES_SQL, ["column"]),
    (cohort.flag_outliers, cohort.FLAG_OUTLIERS_SQL, ["patient_id"]),
    (cohort.outlier_summary, cohort.OUTLIER_SUMMARY_SQL, ["column"]),
    (cohort.missing_profile, cohort.MISSING_PROFILE_SQL, ["column"]),
    (cohort.ordinal_encode, cohort.ORDINAL_ENCODE_SQL, ["patient_id"]),
    (cohort.bin_fixed_width, cohort.BIN_FIXED_WIDTH_AGE_SQL, ["patient_id"]),
    (cohort.filter_profile, cohort.FILTER_PROFILE_SQL, ["patient_id"]),
    (cohort.joint_risk, cohort.JOINT_RISK_SQL, ["profile"]),
    (cohort.region_risk_profile, cohort.REGION_RISK_PROFILE_SQL, ["region"]),
    (cohort.correlation_matrix, cohort.CORRELATION_MATRIX_SQL, ["x", "y"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, keys):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    for frame in (got, want):
        if "recorded_at" in frame.columns:
            frame["recorded_at"] = pd.to_datetime(frame["recorded_at"], utc=True).dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    assert_same_rows(got, want, keys)
