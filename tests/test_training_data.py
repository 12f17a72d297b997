import numpy as np
import pytest
from pyspark.sql import functions as F
from creditlake.operators import prep as P
from creditlake.plans import training_data as TD
from creditlake.plans.training_data_sql import TRAINING_DATA_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["impute_missing", "select_model_features", "class_balance"])
def test_matches_reference_sql(spark, mid_dir, name):
    assert_same(getattr(TD, name)(spark, mid_dir), duck(TRAINING_DATA_SQL[name], mid_dir))


def test_impute_fills_injected_nulls(spark):
    # Made-up master rows with nulls injected for the test.
    df = spark.createDataFrame(
        [("a", None, 1.0, 3), ("b", 2.0, None, None), ("c", 4.0, 5.0, 1), ("d", 8.0, None, 2)],
        "customer_id string, avg_balance double, stress_score double, missed_bills long")
    out = {r["customer_id"]: r for r in P.impute_missing(df)[0].collect()}
    assert out["a"]["avg_balance"] == 4.0          # median of 2, 4, 8
    assert out["b"]["stress_score"] == 3.0         # median of 1, 5
    assert out["b"]["missed_bills"] == 0


def test_stratified_split_quotas_and_stability(spark, mid_dir):
    table = TD.select_model_features(spark, mid_dir)
    split = P.stratified_split(table).collect()
    again = {r["customer_id"]: r["split"] for r in
             P.stratified_split(table.repartition(7).orderBy(F.rand(3))).collect()}
    assert {r["customer_id"]: r["split"] for r in split} == again
    for label in (0, 1):
        rows = [r for r in split if r["label"] == label]
        test = sum(r["split"] == "test" for r in rows)
        assert test == int(np.floor(0.2 * len(rows) + 0.5))


def _nan_d2(x):
    diff = (x[:, None, :] - x[None, :, :]) ** 2
    present = (~np.isnan(diff)).sum(axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        d2 = np.nansum(diff, axis=2) * (x.shape[1] / present)
    d2[present == 0] = np.inf
    return d2


def _brute_knn(x, k):
    d2 = _nan_d2(x)
    np.fill_diagonal(d2, np.inf)
    return np.argsort(d2, axis=1, kind="stable")[:, :k], np.sort(d2, axis=1)


def test_smote_balances_and_interpolates(spark, mid_dir):
    train, _ = TD._train_rows(spark, mid_dir)
    out = P.smote(spark, train)
    rows = out.collect()
    counts = {}
    for r in rows:
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    assert counts[0] == counts[1]
    minority = min(set(r["label"] for r in rows if r["synthetic"]))
    orig = np.array([[r[c] if r[c] is not None else np.nan for c in P.MODEL_FEATURES]
                     for r in rows if not r["synthetic"] and r["label"] == minority], dtype=float)
    nn, _ = _brute_knn(orig, 5)
    synth = [np.array([r[c] if r[c] is not None else np.nan for c in P.MODEL_FEATURES],
                      dtype=float) for r in rows if r["synthetic"]]
    assert len(synth) > 0
    complete = [s for s in synth if not np.isnan(s).any()]
    assert len(complete) > 0.8 * len(synth)
    for s in complete[:200]:
        ok = False
        for i in range(len(orig)):
            if np.isnan(orig[i]).any():
                continue
            for j in nn[i]:
                if np.isnan(orig[j]).any():
                    continue
                d = orig[j] - orig[i]
                t = s - orig[i]
                u = float(np.dot(t, d) / np.dot(d, d)) if np.dot(d, d) else 0.0
                if -1e-9 <= u < 1 + 1e-9 and np.allclose(orig[i] + u * d, s, rtol=1e-9, atol=1e-6):
                    ok = True
                    break
            if ok:
                break
        assert ok


def test_smote_rejects_tiny_minority(spark):
    # Made-up training rows with a three-row minority.
    rows = [(f"c{i}", float(i), 1 if i < 3 else 0) for i in range(20)]
    df = spark.createDataFrame(rows, "customer_id string, f double, label int")
    with pytest.raises(ValueError):
        P.smote(spark, df, features=["f"])


def test_standard_scale_laws(spark, mid_dir):
    scaled = TD.standard_scale(spark, mid_dir)
    train = scaled.where("split = 'train'")
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in P.MODEL_FEATURES],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in P.MODEL_FEATURES]).first()
    for c in P.MODEL_FEATURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0) or stats[f"s_{c}"] == pytest.approx(0.0)
    assert scaled.where("split = 'test' and synthetic").count() == 0
