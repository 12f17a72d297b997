from datetime import datetime

import pytest
from pyspark.sql import functions as F

from creditlake.operators import early_warning as EW
from creditlake.operators import point_in_time as PT
from creditlake.operators.prep import MODEL_FEATURES
from creditlake.plans import early_warning
from creditlake.plans.early_warning_sql import POINT_IN_TIME_TRAINING_SET_SQL
from creditlake.sources import schemas as S
from creditlake.sources import tables as T
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_training_set_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(early_warning.point_in_time_training_set(spark, folder), duck(POINT_IN_TIME_TRAINING_SET_SQL, folder))


def test_later_rows_never_change_features(spark, small_dir):
    """Every event is restated after the last date with values made up for this test."""
    raw = T.read_raw_tables(spark, small_dir)
    later = {name: df.withColumn("timestamp", F.greatest("timestamp", F.lit(datetime(2026, 4, 1)))) for name, df in raw.items()}
    later[S.APPLICATIONS] = later[S.APPLICATIONS].withColumn("income_monthly", F.lit(9e9)).withColumn("risk_grade", F.lit("E"))
    later[S.SIGNALS] = later[S.SIGNALS].withColumn("cash_flow_ratio", F.lit(0.01))
    later[S.REPAYMENTS] = later[S.REPAYMENTS].withColumn("amount_paid", F.lit(0.0)).withColumn("is_partial", F.lit(True))

    def rows(tables):
        features = PT.features_as_of(*[tables[t] for t in S.RAW_TABLES], early_warning.QUARTER_STARTS)
        rounded = [F.round(c, 6).alias(c) if t == "double" else c for c, t in features.dtypes]
        return sorted(map(str, features.select(*rounded).collect()))
    before = rows(raw)
    assert before == rows({name: df.unionByName(later[name]) for name, df in raw.items()})


def test_alerts_follow_the_features_alone(spark, mid_dir):
    """Every test label is turned round; no probability moves."""
    rows = early_warning.point_in_time_training_set(spark, mid_dir).cache()
    model = EW.fit(rows.where("split = 'train'"), MODEL_FEATURES)
    test = rows.where("split = 'test'")

    def probabilities(df):
        return {r.customer_id: r.probability for r in EW.ranked(model.score(df)).collect()}
    assert probabilities(test) == probabilities(test.withColumn("label", 1 - F.col("label")))

    alerts = early_warning.early_warning_run(spark, mid_dir).orderBy("alert_rank").collect()
    assert [r.alert_rank for r in alerts] == list(range(1, test.count() + 1))
    assert alerts == sorted(alerts, key=lambda r: (-r.probability, r.customer_id))
    again = early_warning.early_warning_run(spark, mid_dir).orderBy("alert_rank").collect()
    assert [r.customer_id for r in again] == [r.customer_id for r in alerts]


def test_alerts_beat_the_credit_score(spark):
    rows = early_warning.early_warning_run(spark, data_dir("sf0.1"))
    scores = early_warning.point_in_time_training_set(spark, data_dir("sf0.1")).where("split = 'test' and credit_score_proxy is not null")
    alone = EW.quality(scores.select((-F.col("credit_score_proxy")).alias("probability"), "label")).first().auc
    assert EW.quality(rows).first().auc > alone + 0.02
