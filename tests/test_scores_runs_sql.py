"""Score evaluation and run-log jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from cohortlens.plans import evaluation, linear, runs
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL, ["model"]),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL, ["model", "threshold"]),
    (evaluation.score_calibration, evaluation.SCORE_CALIBRATION_SQL, ["model", "decile"]),
    (runs.trial_history, runs.TRIAL_HISTORY_SQL, ["study", "trial"]),
    (runs.leaderboard, runs.LEADERBOARD_SQL, ["run_id", "kind"]),
    (linear.coefficient_table, linear.COEFFICIENT_TABLE_SQL, ["model", "feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, keys):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    assert_same_rows(got, want, keys)
