"""Early warning: a model of coming late payments, its ranking of borrowers and what drives it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.running import running_totals
from creditlake.operators import evaluate as EV
from creditlake.operators import models as M
from creditlake.operators import prep as P


@dataclass
class WarningModel:
    """A logistic model over scaled features, with all it needs to score new rows."""

    fit: M.LogisticFit
    medians: dict[str, float | None]
    scaler: dict[str, tuple[float, float]]

    def inputs(self, rows: DataFrame) -> DataFrame:
        """Gaps filled and features scaled as in training."""
        return P.apply_scaler(M.fill_inputs(rows, self.fit.features, self.medians), self.scaler)

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability``; other columns stay as they are."""
        given = F.struct(*[F.col(c) for c in rows.columns])
        return self.fit.probability(self.inputs(rows.withColumn("_given", given))).select("_given.*", "probability")

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per feature, and one for the intercept."""
        rows = [(f, w, self.medians.get(f), *self.scaler[f]) for f, w in zip(self.fit.features, self.fit.coefficients, strict=True)]
        return spark.createDataFrame([*rows, ("intercept", self.fit.intercept, None, None, None)],
                                     "term string, coefficient double, median double, mean double, deviation double")


def fit(train: DataFrame, features: list[str]) -> WarningModel:
    """Fit on rows with ``label``; nothing else than the features is an input."""
    medians = M.input_medians(train, features)
    filled = M.fill_inputs(train.select(*features, "label"), features, medians).checkpoint()
    scaler = P.fit_scaler(filled, features)
    return WarningModel(M.train_logistic(P.apply_scaler(filled, scaler), features), medians, scaler)


def ranked(scored: DataFrame) -> DataFrame:
    """Scored borrowers with ``alert_rank`` from 1 for the highest probability, ties by customer."""
    rows = scored.select("customer_id", "as_of", "probability", "label")
    order = [F.col("probability").desc(), F.col("customer_id")]
    return (running_totals(rows, order, {"alert_rank": F.lit(1).cast("long")})
            .select("customer_id", "as_of", "probability", "alert_rank", "label"))


def quality(scored: DataFrame) -> DataFrame:
    """AUC and Gini over scored rows with their labels."""
    auc = EV.auc_by_run(scored.select(F.lit(0).alias("run_id"), F.col("probability").alias("score"), "label"))
    return auc.select("auc", (2 * F.col("auc") - 1).alias("gini"))


def drivers(model: WarningModel, rows: DataFrame, features: list[str], count: int = 5) -> DataFrame:
    """The features that move the log-odds most, on average over the rows.

    For a linear model a feature's exact attribution is its weight times its distance from the mean.
    """
    weight = dict(zip(model.fit.features, model.fit.coefficients, strict=True))
    moved = model.inputs(rows).agg(*[F.avg(F.abs(F.col(f) * weight[f])).alias(f) for f in features])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_abs_effect")) for f in features])
    return moved.select(F.inline(pairs)).orderBy(F.col("mean_abs_effect").desc(), "feature").limit(count)
