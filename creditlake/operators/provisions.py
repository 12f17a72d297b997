"""The monthly loan tape, and what open loans are expected to lose."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.operators.lending import booked_loans
from creditlake.operators.warehouse import DELINQUENT_DPD, LOSS_GIVEN_DEFAULT

#: Days from one instalment to the next.
INSTALMENT_DAYS = 30


def payments_by_month(repayments: DataFrame) -> DataFrame:
    """What each month adds to a loan's payments, from all versions of the events.

    A version counts from its month until that of the next version, which takes it back. So later
    months need no copy of earlier payments, and corrections never reach back in time.
    """
    following = F.lead("timestamp").over(Window.partitionBy("event_id").orderBy("timestamp"))
    began, ended = F.last_day("timestamp"), F.last_day(following)
    versions = (repayments.select("loan_id", F.coalesce("amount_paid", F.lit(0.0)).alias("paid"), began.alias("began"), ended.alias("ended"))
                .where("loan_id is not null and (ended is null or ended > began)"))
    changes = F.array(F.struct(F.col("began").alias("month_end"), F.lit(1).alias("n"), F.col("paid").alias("amount")),
                      F.struct(F.col("ended").alias("month_end"), F.lit(-1).alias("n"), (-F.col("paid")).alias("amount")))
    return (versions.select("loan_id", F.inline(changes)).where("month_end is not null")
            .groupBy("loan_id", "month_end").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))


def loan_tape(bookings: DataFrame, applications: DataFrame, repayments: DataFrame, last: date) -> DataFrame:
    """Every booked loan at each month end from its disbursement to ``last``, as known on that day.

    ``repayments`` holds all versions of the events. Columns that need a missing value are null.
    """
    loans = booked_loans(bookings, applications)
    firsts = F.sequence(F.trunc("disbursed_at", "month"), F.lit(last), F.expr("interval 1 month"))
    tenure = F.when(F.col("loan_tenure_months") >= 1, F.col("loan_tenure_months"))
    grid = (loans.where(F.last_day("disbursed_at") <= F.lit(last))
            .select("loan_id", F.explode(F.transform(firsts, F.last_day)).alias("month_end"), F.struct(
                "customer_id", "risk_grade", "disbursed_amount", tenure.alias("tenure"),
                F.try_to_date("origination_date").alias("originated")).alias("loan")))
    # At most one row per loan and month on either side.
    so_far = Window.partitionBy("loan_id").orderBy("month_end").rangeBetween(Window.unboundedPreceding, 0)
    rows = (grid.unionByName(payments_by_month(repayments), allowMissingColumns=True)
            .withColumns({"payments": F.coalesce(F.sum("n").over(so_far), F.lit(0)),
                          "collected": F.coalesce(F.sum("amount").over(so_far), F.lit(0.0))})
            .where("loan is not null").select("loan_id", "month_end", "loan.*", "payments", "collected"))
    remaining = F.when(F.col("tenure").isNotNull(), F.greatest(F.col("tenure") - F.col("payments"), F.lit(0)))
    due = F.date_add("originated", (INSTALMENT_DAYS * (F.col("payments") + 1)).cast("int"))
    late = F.datediff("month_end", due)
    overdue = F.when(F.col("remaining") == 0, 0).when(F.col("remaining").isNotNull() & late.isNotNull(), F.greatest(late, F.lit(0)))
    return rows.withColumn("remaining", remaining).select(
        "loan_id", "month_end", "customer_id", "risk_grade", "payments", "collected", "remaining",
        (F.col("disbursed_amount") * F.col("remaining") / F.col("tenure")).alias("principal_outstanding"),
        overdue.cast("long").alias("days_overdue"))


STATES = ("current", "late", "default")


def state(days_overdue: Column) -> Column:
    return F.when(days_overdue > DELINQUENT_DPD, "default").when(days_overdue > 0, "late").when(days_overdue == 0, "current")


def expected_credit_loss(tape: DataFrame, last: date, lgd: float = LOSS_GIVEN_DEFAULT) -> DataFrame:
    """Per open loan at ``last``: its state, chance of default before it is repaid, and expected loss.

    The chances of each month are the shares of past moves between states within the loan's grade. A state that
    none has left so far stays as it is, and default is final.
    """
    known = tape.select("loan_id", "month_end", "risk_grade", "remaining", "principal_outstanding", state(F.col("days_overdue")).alias("state"))
    following = Window.partitionBy("loan_id").orderBy("month_end")
    moves = (known.withColumn("next", F.lead("state").over(following)).where("remaining > 0 and state <> 'default' and next is not null")
             .groupBy("risk_grade", "state").agg(*[F.avg((F.col("next") == s).cast("double")).alias(s) for s in STATES]))
    chances = moves.groupBy(F.coalesce("risk_grade", F.lit("")).alias("_grade"), F.col("risk_grade").isNull().alias("_none")).agg(
        F.map_from_entries(F.collect_list(F.struct("state", F.struct(*STATES)))).alias("chances"))  # two states for each grade
    open_loans = known.where((F.col("month_end") == F.lit(last)) & (F.col("remaining") > 0))
    rows = (open_loans.withColumns({"_grade": F.coalesce("risk_grade", F.lit("")), "_none": F.col("risk_grade").isNull()})
            .join(F.broadcast(chances), ["_grade", "_none"], "left"))

    def chance(before: str, after: str) -> Column:
        return F.coalesce(F.col("chances")[before][after], F.lit(1.0 if before == after else 0.0))

    def month(now: Column, _: Column) -> Column:
        return F.struct(*[(now["current"] * chance("current", s) + now["late"] * chance("late", s)
                           + (now["default"] if s == "default" else F.lit(0.0))).alias(s) for s in STATES])
    start = F.struct(*[(F.col("state") == s).cast("double").alias(s) for s in STATES])
    later = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("remaining")), start, month)["default"]
    probability = F.when(F.col("state") == "default", 1.0).otherwise(later)
    return rows.withColumn("default_probability", F.when(F.col("state").isNotNull(), probability)).select(
        "loan_id", "risk_grade", "state", "principal_outstanding", "default_probability",
        (F.col("default_probability") * lgd * F.col("principal_outstanding")).alias("expected_loss"))
