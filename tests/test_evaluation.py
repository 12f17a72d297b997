import pytest
from creditlake.plans import evaluation
from creditlake.plans.evaluation_sql import CLASSIFICATION_METRICS_SQL, EVALUATION_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["classification_metrics", "classification_report",
                                  "compare_models"])
def test_matches_reference_sql(spark, mid_dir, name):
    assert_same(getattr(evaluation, name)(spark, mid_dir), duck(EVALUATION_SQL[name], mid_dir),
                rel=1e-9)


def test_odd_tables(spark, odd_dir):
    assert_same(evaluation.compare_models(spark, odd_dir),
                duck(EVALUATION_SQL["compare_models"], odd_dir))


def test_approx_auc_within_tolerance(spark, mid_dir):
    exact = {r["run_id"]: r["auc"] for r in duck(
        CLASSIFICATION_METRICS_SQL.replace("round(pairs.auc * 10000.0) / 10000.0", "pairs.auc"),
        mid_dir).to_dict("records")}
    got = evaluation.approx_auc(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["auc"] - exact[r["run_id"]]) <= 0.002
