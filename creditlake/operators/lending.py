"""What loans have earned so far, and where lending stops paying.

Payments are added up per loan before they meet anything else, so a borrower with a
large share of them costs no more than others. Many loans can hang on one application;
that join treats busy applications apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions.joins import skew_aware_left_join
from creditlake.functions.running import running_totals
from creditlake.operators.warehouse import DELINQUENT_DPD


def _zero(column: Column | str) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(0.0))


def booked_loans(bookings: DataFrame, applications: DataFrame) -> DataFrame:
    """One row per booked loan with the terms of the application behind it, null without one."""
    terms = applications.select(F.col("event_id").alias("application_event_id"), F.lit(True).alias("has_application"),
                                "risk_grade", "loan_product", "loan_tenure_months", "origination_date",
                                "cost_of_acquisition_inr")
    return skew_aware_left_join(bookings.dropDuplicates(["loan_id"]), terms, "application_event_id")


def realised_returns(bookings: DataFrame, applications: DataFrame, repayments: DataFrame,
                     dpd_threshold: int = DELINQUENT_DPD) -> DataFrame:
    """Per risk grade and product: loans, late loans, money out, money in and what is left.

    A loan has earned what it collected, less the share of principal that its payments so far should have
    repaid. Acquisition cost counts once per application. Loans without a known application
    form a group without grade and product. A loan without amount or tenure earns nothing.
    """
    paid = repayments.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").alias("collected"),
        F.max("days_past_due").alias("max_dpd"))
    loans = booked_loans(bookings, applications).join(paid, "loan_id", "left")
    tenure = F.when(F.col("loan_tenure_months") >= 1, F.col("loan_tenure_months"))
    # The smaller of the two, null without a tenure.
    due = F.col("disbursed_amount") * F.least(tenure, F.coalesce("payments", F.lit(0))) / tenure
    # First per application, so that its cost counts once.
    per_application = loans.groupBy("application_event_id", "has_application", "risk_grade", "loan_product").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("max_dpd") > dpd_threshold).alias("late_loans"),
        F.sum(_zero("disbursed_amount")).alias("disbursed"), F.sum(_zero("collected")).alias("collected"),
        F.sum(_zero(_zero("collected") - due)).alias("earned"), F.max("cost_of_acquisition_inr").alias("cost"))
    return per_application.groupBy("risk_grade", "loan_product").agg(
        F.sum("loans").alias("loans"), F.sum("late_loans").alias("late_loans"), F.sum("disbursed").alias("disbursed"),
        F.sum("collected").alias("collected"), F.sum(F.col("earned") - _zero("cost")).alias("realised_return"))


def approval_cutoffs(scored: DataFrame, returns: DataFrame) -> DataFrame:
    """What accepting every borrower up to each score would have meant.

    ``scored`` holds ``customer_id``, ``score`` and ``label`` of one model run, ``returns``
    each customer's ``risk_adjusted_return`` in whole hundredths. ``best`` marks the cut-off with the
    greatest return, the lowest one if several share it.
    """
    cents = F.round(F.col("risk_adjusted_return") * 100).cast("decimal(38,0)")
    per_score = (scored.join(returns.select("customer_id", cents.alias("cents")), "customer_id", "left")
                 .groupBy("score").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("late"),
                                       F.coalesce(F.sum("cents"), F.lit(0)).cast("decimal(38,0)").alias("cents")))
    running = running_totals(per_score.withColumnRenamed("score", "cutoff"), [F.col("cutoff")],
                             {"accepted": F.col("rows"), "delinquent": F.col("late"), "earned": F.col("cents")}).checkpoint()
    whole = running.agg(F.max("accepted").alias("everyone"),
                        F.min_by("cutoff", F.struct(-F.col("earned"), "cutoff")).alias("best_cutoff"))
    return running.crossJoin(F.broadcast(whole)).select(  # one row
        "cutoff", "accepted", (F.col("accepted") / F.col("everyone")).alias("approval_rate"),
        (F.col("delinquent") / F.col("accepted")).alias("delinquency_rate"),
        (F.col("earned").cast("double") / 100).alias("total_return"), (F.col("cutoff") == F.col("best_cutoff")).alias("best"))


SEGMENT_COLUMNS = ["risk_grade", "primary_product", "tenure_band", "acquisition_channel", "employment_type", "city_tier"]


def loss_making_segments(mart: DataFrame, columns: list[str] = SEGMENT_COLUMNS, least_share: float = 0.01) -> DataFrame:
    """The broadest combinations of column values whose customers lose money together.

    A combination counts from ``least_share`` of all customers on, and null is a value like any other. Combinations
    within a reported one are left out. The mart is reduced to one row per full combination first; all
    broader ones are added up from those.
    """
    cents = F.round(F.col("risk_adjusted_return") * 100).cast("decimal(38,0)")
    cells = mart.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum("is_delinquent").alias("late"),
                                       F.sum(cents).cast("decimal(38,0)").alias("cents")).checkpoint()
    everyone = cells.agg(F.sum("n")).first()[0] or 0
    segments = cells.cube(*columns).agg(
        F.grouping_id().alias("open"), F.sum("n").alias("customers"), F.sum("late").alias("late"), F.sum("cents").alias("cents"))
    everything = (1 << len(columns)) - 1
    # At most 1 / least_share segments for each choice of columns.
    losing = (segments.where((F.col("open") != everything) & (F.col("customers") >= everyone * least_share) & (F.col("cents") < 0))
              .withColumn("fixed", everything - F.col("open")).checkpoint())
    bits = {c: 1 << (len(columns) - 1 - i) for i, c in enumerate(columns)}

    def place(fixed: Column) -> Column:
        return F.struct(fixed.alias("fixed"), *[F.when(fixed.bitwiseAND(bit) > 0, F.col(c)).alias(c) for c, bit in bits.items()])
    broader = F.filter(F.sequence(F.lit(1), F.lit(everything - 1)),
                       lambda x: (x != F.col("fixed")) & (x.bitwiseAND(F.col("fixed").cast("int")) == x))
    covered = (losing.withColumn("wider", F.explode(broader)).select(place(F.col("fixed")).alias("segment"), place(F.col("wider").cast("long")).alias("wider"))
               .join(losing.select(place(F.col("fixed")).alias("wider")), "wider").select("segment").distinct())
    names = F.concat_ws(",", *[F.when(F.col("fixed").bitwiseAND(bit) > 0, c) for c, bit in bits.items()])
    return (losing.withColumn("segment", place(F.col("fixed"))).join(covered, "segment", "left_anti")
            .select(names.alias("fixed_columns"), *columns, "customers", (F.col("late") / F.col("customers")).alias("delinquency_rate"),
                    (F.col("cents").cast("double") / 100).alias("total_return")))
