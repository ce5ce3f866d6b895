"""Queries over tables without rows give a result instead of an error."""

import pytest

from bootlace.plans import claims, claims_models, jobs, sim, skew
from bootlace.sources.tables import SCHEMAS, table_path

#: Query and the number of rows it returns without input.
QUERIES = [
    (claims.claim_value_interval, 1),
    (claims.claim_value_standard_error, 1),
    (claims.policy_bootstrap_interval, 1),
    (claims.per_policy_value_intervals, 0),
    (claims.cluster_size_profile, 0),
    (claims.median_interval, 1),
    (claims.channel_value_intervals, 0),
    (claims.yearly_value_change, 0),
    (claims_models.full_fit, 2),
    (claims_models.linear_coef_intervals, 2),
    (claims_models.gbm_age_predictions, 0),
    (claims_models.gbm_deviance_path, 0),
    (claims_models.gbm_metric_intervals, 0),
    (claims_models.gbm_prediction_intervals, 0),
    (jobs.policy_tweedie_gbm_bootstrap_on_dir, 0),
    (sim.tweedie_prediction_intervals, 0),
    (sim.tweedie_coef_intervals, None),
    (skew.skew_truncated_interval, 1),
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-rows"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize(("query", "n_rows"), QUERIES, ids=lambda q: getattr(q, "__name__", ""))
def test_no_rows(spark, empty_dir, query, n_rows):
    rows = query(spark, empty_dir).collect()
    assert n_rows is None or len(rows) == n_rows
