"""Reference SQL of the evaluation jobs, for DuckDB.

AUC is stated by brute force: every positive-negative pair of a run, a win
counting 1 and a tie one half.
"""

from creditlake.plans.warehouse_sql import MART_CTES

SCORED_CTES = MART_CTES + """,
scored AS (
  SELECT s.run_id, s.score, m.is_delinquent AS label,
         CAST(s.score > 0.5 AS INTEGER) AS prediction
  FROM (SELECT DISTINCT * FROM model_scores) s JOIN mart m ON s.customer_id = m.customer_id
  WHERE s.score IS NOT NULL),
pairs AS (
  SELECT p.run_id,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
           / count(*) AS auc
  FROM scored p JOIN scored n ON p.run_id = n.run_id AND p.label = 1 AND n.label = 0
  GROUP BY p.run_id),
conf AS (
  SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
         count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn
  FROM scored GROUP BY run_id),
pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rec
  FROM conf),
metrics AS (
  SELECT pr.run_id, r.model_name, r.version, pr.rows, pr.positives,
         round(pairs.auc * 10000.0) / 10000.0 AS auc,
         round((2.0 * pairs.auc - 1.0) * 10000.0) / 10000.0 AS gini,
         round(prec * 10000.0) / 10000.0 AS "precision",
         round(rec * 10000.0) / 10000.0 AS recall,
         round(CASE WHEN prec + rec > 0 THEN 2.0 * prec * rec / (prec + rec) ELSE 0.0 END
               * 10000.0) / 10000.0 AS f1
  FROM pr JOIN pairs USING (run_id) JOIN model_runs r USING (run_id))
"""

CLASSIFICATION_METRICS_SQL = SCORED_CTES + "SELECT * FROM metrics"

COMPARE_MODELS_SQL = SCORED_CTES + """
SELECT m.run_id, m.model_name, m.version, r.algorithm, m.rows, m.auc, m.gini, m."precision",
       m.recall, m.f1,
       CASE WHEN m.gini > 0.4 THEN 'Good' ELSE 'Needs improvement' END AS verdict,
       CASE WHEN m.auc < 0.75 THEN 'challenger'
            WHEN m.version = max(CASE WHEN m.auc >= 0.75 THEN m.version END)
                             OVER (PARTITION BY m.model_name) THEN 'champion'
            ELSE 'archived' END AS status
FROM metrics m JOIN model_runs r USING (run_id)
"""

CLASSIFICATION_REPORT_SQL = SCORED_CTES + """,
per_class AS (
  SELECT run_id, rows,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS gp,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS gr,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS bp,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS br,
    tn + fp AS gs, tp + fn AS bs, tp + tn AS correct
  FROM conf),
f AS (
  SELECT *, CASE WHEN gp + gr > 0 THEN 2 * gp * gr / (gp + gr) ELSE 0.0 END AS gf,
            CASE WHEN bp + br > 0 THEN 2 * bp * br / (bp + br) ELSE 0.0 END AS bf
  FROM per_class)
SELECT run_id, 'Good' AS class, gp AS "precision", gr AS recall, gf AS f1_score, gs AS support FROM f
UNION ALL SELECT run_id, 'Bad', bp, br, bf, bs FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, correct / rows, rows FROM f
UNION ALL SELECT run_id, 'macro avg', (gp + bp) / 2, (gr + br) / 2, (gf + bf) / 2, rows FROM f
UNION ALL SELECT run_id, 'weighted avg', (gp * gs + bp * bs) / rows, (gr * gs + br * bs) / rows,
                 (gf * gs + bf * bs) / rows, rows FROM f
"""

EVALUATION_SQL = {
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "compare_models": COMPARE_MODELS_SQL,
}
