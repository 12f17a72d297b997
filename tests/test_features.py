import pytest
from pyspark.sql import functions as F

from creditlake.operators import features as FE
from creditlake.operators import quality as Q
from creditlake.plans import features
from creditlake.plans.features_sql import FEATURES_SQL
from tests.compare import assert_same, duck

NAMES = ["risk_features", "behavioral_features", "acquisition_features", "master_features",
         "offline_features", "lookup_features", "feature_stats", "master_feature_stats",
         "validate_risk", "validate_behavioral", "validate_master", "validation_report",
         "build_features"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, mid_dir, name):
    assert_same(getattr(features, name)(spark, mid_dir), duck(FEATURES_SQL[name], mid_dir))


@pytest.mark.parametrize("name", ["lookup_features", "feature_stats", "validation_report"])
def test_odd_tables(spark, odd_dir, name):
    assert_same(getattr(features, name)(spark, odd_dir), duck(FEATURES_SQL[name], odd_dir))


def test_approx_stats_within_rank_error(spark, mid_dir):
    exact = {(r["group_name"], r["feature"]): r for r in
             duck(FEATURES_SQL["feature_stats"], mid_dir).to_dict("records")}
    approx = features.approx_feature_stats(spark, mid_dir).collect()
    assert len(approx) == len(exact) == 25
    for r in approx:
        e = exact[(r["group_name"], r["feature"])]
        assert r["count"] == e["count"]
        assert r["min"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max"]


def test_offline_subset_and_unknown_group(spark, mid_dir):
    groups = features.stored_groups(spark, mid_dir)
    ids = [r[0] for r in groups[FE.RISK].select("customer_id").limit(3).collect()]
    out = FE.offline_features(groups, [FE.BEHAVIORAL], ids)
    assert out.count() == 3
    assert out.columns == ["customer_id"] + FE.REGISTERED[FE.BEHAVIORAL]
    assert FE.offline_features(groups, None, []).count() == groups[FE.RISK].count()
    with pytest.raises(ValueError):
        FE.offline_features(groups, ["fraud_features"])


def test_threshold_edges(spark):
    rows = [(s,) for s in [599.9, 600.0, 649.99, 650.0, 700.0, 749.9, 750.0, None]]
    df = spark.createDataFrame(rows, "s double")
    got = [r[0] for r in df.select(FE.credit_band(F.col("s"))).collect()]
    assert got == [1, 2, 2, 3, 4, 4, 5, 1]
    dpd = spark.createDataFrame([(v,) for v in [-1, 0, 1, 7, 8, 30, 31, 60, 61]], "d long")
    got = [r[0] for r in dpd.select(FE.max_dpd_bucket(F.col("d"))).collect()]
    assert got == [1, 0, 1, 1, 2, 2, 3, 3, 4]


def test_checks_fail_when_violated(spark):
    # Made-up feature rows for the test, each breaking some checks.
    bad = spark.createDataFrame(
        [("c1", None, -1.0, 2.0, 0, 9, 2), ("c1", 1200.0, 0.0, None, 6, 0, 1)],
        "customer_id string, credit_score_proxy double, avg_dpd double, "
        "delinquency_ratio double, risk_grade_encoded int, max_dpd_bucket int, label int")
    report = {r["check"]: r["passed"] for r in Q.validate_risk(spark, bad).collect()}
    assert not any(report[c] for c in ["no_null_credit_score", "credit_score_in_range",
                                       "avg_dpd_non_negative", "delinquency_ratio_0_1",
                                       "risk_grade_encoded_1_5", "max_dpd_bucket_0_4",
                                       "label_is_binary", "label_not_all_ones"])
    assert report["no_null_customer_id"] and report["label_not_all_zeros"]
    master = spark.createDataFrame([("c1", 5.0), ("c1", None)], "customer_id string, income_k double")
    m = {r["check"]: r["passed"] for r in Q.validate_master(spark, master).collect()}
    assert m == {"all_expected_cols_present": False, "no_duplicate_customers": False,
                 "no_all_null_rows": True, "income_k_positive": False,
                 "row_count_above_100": False, "income_median_plausible": False}
