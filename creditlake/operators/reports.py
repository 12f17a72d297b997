"""Portfolio reports over the borrower mart.

Each report is one grouped aggregate.  "Delinquency %" is
``round(100 * mean(is_delinquent), 1)``, "average return" is
``round(mean(risk_adjusted_return), 0)`` and "average CLV" is
``round(mean(customer_ltv_proxy), 0)``; means skip nulls and rounding is half
away from zero.  The mart holds one row per customer, so every report scans a
table that grows with the book but groups it into a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.rounding import round_half_away
from creditlake.operators.warehouse import DELINQUENT_GRADES, LOSS_GIVEN_DEFAULT, dpd_bucket

# Fixed assessment of each risk grade.
GRADE_ASSESSMENTS = {
    "A": "Prime — Expand",
    "B": "Near-Prime — Grow",
    "C": "Subprime — Price Higher",
    "D": "High Risk — Restrict",
    "E": "Very High — Suspend",
}

# Acquisition channels in report order: (raw lower-case value, display name, verdict).
CHANNEL_LABELS = [
    ("app", "App (Direct)", "Best"),
    ("web", "Web", "Good"),
    ("agent", "Agent", "Marginal"),
    ("partner", "Partner", "Surprising"),
]

# Origination quarters followed by the vintage report, with their trend labels.
COHORT_TRENDS = {
    "2025-Q1": "Baseline",
    "2025-Q4": "Spike",
    "2026-Q1": "Recovery",
    "2026-Q2": "Elevated",
}

POLICY_MIN_TENURE = 12


def _mapping(col: Column, mapping: dict[str, str]) -> Column:
    out = None
    for key, value in mapping.items():
        out = (F.when(col == key, value) if out is None
               else out.when(col == key, value))
    return out


def delinquency_pct() -> Column:
    return round_half_away(F.lit(100.0) * F.avg("is_delinquent"), 1)


def avg_return() -> Column:
    return round_half_away(F.avg("risk_adjusted_return"), 0)


def avg_clv() -> Column:
    return round_half_away(F.avg("customer_ltv_proxy"), 0)


def portfolio_summary(mart: DataFrame) -> DataFrame:
    """One-row headline figures of the mart."""
    agg = mart.agg(
        F.count(F.lit(1)).alias("total_customers"),
        round_half_away(F.avg("income_monthly"), 0).alias("avg_income"),
        round_half_away(F.avg("credit_score_proxy"), 1).alias("avg_credit_score"),
        F.sum("is_delinquent").cast("long").alias("delinquent_count"),
        round_half_away(F.avg("cost_of_acquisition_inr"), 0).alias("avg_cac_inr"),
        round_half_away(F.avg("avg_approval_turnaround_days"), 1).alias("avg_turnaround_days"),
        avg_return().alias("avg_risk_adj_return"),
        avg_clv().alias("avg_clv_proxy"),
        F.count_distinct("cohort_quarter").alias("cohort_count"),
    )
    rate = round_half_away(
        F.lit(100.0) * F.col("delinquent_count") / F.col("total_customers"), 2)
    return agg.select(
        "total_customers", "avg_income", "avg_credit_score", "delinquent_count",
        F.when(F.col("total_customers") > 0, rate).alias("delinquency_rate_pct"),
        "avg_cac_inr", "avg_turnaround_days", "avg_risk_adj_return", "avg_clv_proxy",
        "cohort_count")


def grade_segmentation(mart: DataFrame,
                       assessments: dict[str, str] = GRADE_ASSESSMENTS) -> DataFrame:
    """Which grades make or lose money; sorted by grade, null last."""
    return (mart.groupBy("risk_grade").agg(
        F.count(F.lit(1)).alias("customers"),
        delinquency_pct().alias("delinquency_pct"),
        avg_return().alias("avg_return"),
        avg_clv().alias("avg_clv"))
        .withColumn("assessment", _mapping(F.col("risk_grade"), assessments))
        .orderBy(F.col("risk_grade").asc_nulls_last()))


def channel_economics(mart: DataFrame, labels=CHANNEL_LABELS) -> DataFrame:
    """Unit economics per raw acquisition channel, labelled on its lower case."""
    v = F.lower(F.col("acquisition_channel"))
    name = _mapping(v, {raw: shown for raw, shown, _ in labels})
    verdict = _mapping(v, {raw: verdict for raw, _, verdict in labels})
    order = _mapping(v, {raw: str(i) for i, (raw, _, _) in enumerate(labels)})
    turnaround = round_half_away(F.avg("avg_approval_turnaround_days"), 1)
    return (mart.groupBy("acquisition_channel").agg(
        round_half_away(F.avg("cost_of_acquisition_inr"), 0).alias("avg_cac"),
        turnaround.alias("_turnaround"),
        delinquency_pct().alias("delinquency_pct"),
        avg_return().alias("avg_return"))
        .select(
            "acquisition_channel",
            F.coalesce(name, F.col("acquisition_channel")).alias("channel"),
            "avg_cac",
            F.when(F.col("_turnaround").isNotNull(),
                   F.concat(F.format_string("%.1f", F.col("_turnaround")), F.lit(" days")))
            .alias("turnaround"),
            "delinquency_pct", "avg_return",
            verdict.alias("unit_economics"),
            F.coalesce(order.cast("int"), F.lit(len(labels))).alias("_order"))
        .orderBy("_order", F.col("acquisition_channel").asc_nulls_last())
        .drop("_order"))


def cohort_vintage(mart: DataFrame, trends: dict[str, str] = COHORT_TRENDS) -> DataFrame:
    """Vintage figures of the labelled origination quarters."""
    return (mart.where(F.col("cohort_quarter").isin(*trends.keys()))
            .groupBy("cohort_quarter").agg(
                F.count(F.lit(1)).alias("customers"),
                delinquency_pct().alias("delinquency_pct"),
                avg_return().alias("avg_return"))
            .withColumn("trend", _mapping(F.col("cohort_quarter"), trends))
            .orderBy("cohort_quarter"))


def _kpi_aggs(cond: Column | None, prefix: str, lgd: float) -> list[Column]:
    def only(c: Column) -> Column:
        return c if cond is None else F.when(cond, c)
    delinquent_amount = F.when(F.col("is_delinquent") == 1,
                               F.col("loan_amount") * F.lit(lgd))
    return [
        F.avg(only(F.col("is_delinquent"))).alias(f"{prefix}_delinq"),
        F.avg(only(F.col("risk_adjusted_return"))).alias(f"{prefix}_return"),
        F.sum(only(delinquent_amount)).alias(f"{prefix}_loss"),
        F.sum(only(F.col("loan_amount"))).alias(f"{prefix}_amount"),
        F.avg(only(F.col("customer_ltv_proxy"))).alias(f"{prefix}_clv"),
    ]


def _kpi_struct(prefix: str) -> list[Column]:
    loss = F.coalesce(F.col(f"{prefix}_loss"), F.lit(0.0))
    amount = F.col(f"{prefix}_amount")
    return [
        round_half_away(F.lit(100.0) * F.col(f"{prefix}_delinq"), 1).alias("delinq_rate"),
        round_half_away(F.col(f"{prefix}_return"), 0).alias("avg_return"),
        F.when(amount != 0, round_half_away(F.lit(100.0) * loss / amount, 1))
        .alias("net_credit_loss_rate"),
        round_half_away(F.col(f"{prefix}_clv"), 0).alias("avg_clv"),
    ]


def portfolio_kpis(mart: DataFrame, lgd: float = LOSS_GIVEN_DEFAULT) -> DataFrame:
    """Delinquency rate, average return, net credit loss rate and average CLV."""
    return mart.agg(*_kpi_aggs(None, "all", lgd)).select(*_kpi_struct("all"))


def policy_predicate(excluded_grades=DELINQUENT_GRADES,
                     min_tenure: int = POLICY_MIN_TENURE) -> Column:
    """Loans outside the excluded grades with at least the minimum tenure."""
    return (F.col("risk_grade").isNotNull() & ~F.col("risk_grade").isin(*excluded_grades)
            & F.col("loan_tenure_months").isNotNull()
            & (F.col("loan_tenure_months") >= min_tenure))


def policy_impact(mart: DataFrame, excluded_grades=DELINQUENT_GRADES,
                  min_tenure: int = POLICY_MIN_TENURE,
                  lgd: float = LOSS_GIVEN_DEFAULT) -> DataFrame:
    """KPIs of the whole book beside those under the policy, in one scan."""
    cond = policy_predicate(excluded_grades, min_tenure)
    wide = mart.agg(*_kpi_aggs(None, "base", lgd), *_kpi_aggs(cond, "pol", lgd))
    kpis = ["delinq_rate", "avg_return", "net_credit_loss_rate", "avg_clv"]
    wide = wide.select(
        *[c.alias(f"b_{k}") for c, k in zip(_kpi_struct("base"), kpis)],
        *[c.alias(f"p_{k}") for c, k in zip(_kpi_struct("pol"), kpis)])
    rate_change = round_half_away(F.col("p_delinq_rate") - F.col("b_delinq_rate"), 1)
    return_change = F.when(
        F.col("b_avg_return") != 0,
        round_half_away(F.lit(100.0) * (F.col("p_avg_return") - F.col("b_avg_return"))
                        / F.abs(F.col("b_avg_return")), 1))
    null = F.lit(None).cast("double")
    base = F.struct(F.lit("baseline").alias("scenario"),
                    *[F.col(f"b_{k}").alias(k) for k in kpis],
                    null.alias("delinq_rate_change_pts"),
                    null.alias("avg_return_change_pct"))
    pol = F.struct(F.lit("policy").alias("scenario"),
                   *[F.col(f"p_{k}").alias(k) for k in kpis],
                   rate_change.alias("delinq_rate_change_pts"),
                   return_change.alias("avg_return_change_pct"))
    return wide.select(F.inline(F.array(base, pol)))


def tenure_band(tenure: Column) -> Column:
    return (F.when(tenure < 12, "under_12")
            .when(tenure < 24, "12_to_23")
            .when(tenure >= 24, "24_to_36"))


def product_tenure_profitability(mart: DataFrame) -> DataFrame:
    """Return and delinquency by product and tenure band."""
    return (mart.withColumn("tenure_band", tenure_band(F.col("loan_tenure_months")))
            .groupBy("primary_product", "tenure_band").agg(
                F.count(F.lit(1)).alias("customers"),
                delinquency_pct().alias("delinquency_pct"),
                avg_return().alias("avg_return"))
            .orderBy(F.col("primary_product").asc_nulls_last(),
                     F.col("tenure_band").asc_nulls_last()))


def findings_report(mart: DataFrame, assessments: dict[str, str] = GRADE_ASSESSMENTS,
                    labels=CHANNEL_LABELS,
                    trends: dict[str, str] = COHORT_TRENDS) -> DataFrame:
    """Grade, channel and cohort reports from one scan of the mart.

    A single aggregation over three grouping sets; ``grouping_id`` tells a
    null grade or channel apart from the other sets' placeholder nulls.
    """
    grouped = mart.groupingSets(
        [["risk_grade"], ["acquisition_channel"], ["cohort_quarter"]],
        "risk_grade", "acquisition_channel", "cohort_quarter",
    ).agg(F.grouping_id().alias("_gid"),
          delinquency_pct().alias("delinquency_pct"),
          avg_return().alias("avg_return"))
    # grouping_id bits (risk_grade, acquisition_channel, cohort_quarter):
    # 0b011 grade set, 0b101 channel set, 0b110 cohort set.
    gid = F.col("_gid")
    channel_verdict = _mapping(F.lower(F.col("acquisition_channel")),
                               {raw: verdict for raw, _, verdict in labels})
    report = (F.when(gid == 3, "grade").when(gid == 5, "channel").when(gid == 6, "cohort"))
    segment = (F.when(gid == 3, F.col("risk_grade"))
               .when(gid == 5, F.col("acquisition_channel"))
               .when(gid == 6, F.col("cohort_quarter")))
    label = (F.when(gid == 3, _mapping(F.col("risk_grade"), assessments))
             .when(gid == 5, channel_verdict)
             .when(gid == 6, _mapping(F.col("cohort_quarter"), trends)))
    out = grouped.select(report.alias("report"), segment.alias("segment"),
                         label.alias("label"), "delinquency_pct", "avg_return")
    return (out.where((F.col("report") != "cohort")
                      | F.col("segment").isin(*trends.keys()))
            .orderBy("report", F.col("segment").asc_nulls_last()))


def orphan_events(repayments: DataFrame, signals: DataFrame,
                  applications: DataFrame) -> DataFrame:
    """Customers whose payments or snapshots match no application.

    Events are rolled up per customer first, so the anti-join compares one
    row per customer on each side.
    """
    applicants = applications.select("customer_id").distinct()
    parts = []
    for name, events in (("repayments", repayments), ("behavioral_signals", signals)):
        per_customer = events.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"))
        parts.append(per_customer.join(applicants, "customer_id", "left_anti")
                     .select(F.lit(name).alias("table_name"), "customer_id",
                             "events", "first_ts", "last_ts"))
    return parts[0].unionByName(parts[1])


def roll_rates(repayments: DataFrame) -> DataFrame:
    """Share of instalments moving between DPD buckets from one instalment to the next.

    Instalments of a loan are ordered by due date (then payment time and
    event id); each consecutive pair is one transition from the earlier
    instalment's bucket to the later one's.  The window runs per loan, whose
    instalments are few even when one borrower holds many loans.
    """
    order = Window.partitionBy("loan_id").orderBy("emi_due_date", "timestamp", "event_id")
    pairs = (repayments.where(F.col("loan_id").isNotNull())
             .select("loan_id", "emi_due_date", "timestamp", "event_id",
                     dpd_bucket(F.col("days_past_due")).alias("to_bucket"))
             .withColumn("from_bucket", F.lag("to_bucket").over(order))
             .where(F.col("from_bucket").isNotNull()))
    counts = pairs.groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("transitions"))
    # At most 4 x 4 rows remain: the share window runs over a bounded table.
    per_from = Window.partitionBy("from_bucket")
    return (counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(per_from))
            .orderBy("from_bucket", "to_bucket"))


def vintage_curve(dim: DataFrame, repayments: DataFrame, dpd_threshold: int = 30) -> DataFrame:
    """Cumulative share of each cohort past ``dpd_threshold`` days by month on book.

    A customer's month on book for an instalment is the whole months from the
    customer's first origination date to the instalment's due date, never
    below 0; a month runs to the same day of the next month, or to its last
    day when both dates are month ends (31 May to 30 June is one month).  ``delinquent`` counts customers whose first instalment past the
    threshold falls at or before that month; ``customers`` counts the cohort's
    applicants with a valid origination date.  Instalments without a due date are left out.  Rows run from month 0 to the
    book's latest month on book for every cohort.
    """
    start = F.try_to_date(F.col("origination_date"))
    cohorts = (dim.where(start.isNotNull())
               .select("customer_id", start.alias("start"),
                       F.concat_ws("", F.year(start).cast("string"), F.lit("-Q"),
                                   F.quarter(start).cast("string")).alias("cohort_quarter")))

    def month_on_book(due: str) -> Column:
        return F.greatest(F.floor(F.months_between(F.col(due), F.col("start"))), F.lit(0)).cast("int")

    # Later due dates never have a lower month on book, so two dates say all about a customer.
    dates = repayments.where(F.col("emi_due_date").isNotNull()).groupBy("customer_id").agg(
        F.max("emi_due_date").alias("last_due"),
        F.min(F.when(F.col("days_past_due") > dpd_threshold, F.col("emi_due_date"))).alias("bad_due"))
    payers = dates.join(cohorts, "customer_id")
    horizon = payers.agg(F.max(month_on_book("last_due"))).first()[0] or 0
    sizes = cohorts.groupBy("cohort_quarter").agg(F.count(F.lit(1)).alias("customers"))
    bad = (payers.where(F.col("bad_due").isNotNull())
           .groupBy("cohort_quarter", month_on_book("bad_due").alias("month_on_book"))
           .agg(F.count(F.lit(1)).alias("new_bad")))
    # Cohorts x months on book: a few hundred rows whatever the book's size.
    grid = sizes.select("cohort_quarter", "customers",
                        F.explode(F.sequence(F.lit(0), F.lit(int(horizon))))
                        .alias("month_on_book"))
    upto = Window.partitionBy("cohort_quarter").orderBy("month_on_book") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(bad, ["cohort_quarter", "month_on_book"], "left")
            .withColumn("delinquent", F.sum(F.coalesce(F.col("new_bad"), F.lit(0))).over(upto)
                        .cast("long"))
            .select("cohort_quarter", F.col("month_on_book").cast("int"), "customers",
                    "delinquent", (F.col("delinquent") / F.col("customers")).alias("rate"))
            .orderBy("cohort_quarter", "month_on_book"))
