"""DuckDB reference SQL for the queries that evaluate stored linear models."""

from tickerloom.queries.inputs_sql import CUTOFF, LINEAR_SCORE, MERGED_CTE

_SCORED_CTE = f"""{MERGED_CTE},
scored AS (SELECT model_id, date, label, {LINEAR_SCORE} AS score FROM examples, linear_models)"""

LINEAR_MODELS_MSE = f"""
WITH {_SCORED_CTE}
SELECT model_id, if(date < {CUTOFF}, 'train', 'test') AS split, count(*) AS n,
    favg(pow(score - label, 2)) AS mse
FROM scored WHERE date IS NOT NULL GROUP BY ALL"""

LINEAR_CUT_SWEEP = f"""
WITH {_SCORED_CTE}
SELECT model_id, cut_pct::INT AS cut_pct,
    count(*) FILTER (label = 1 AND abs(score) > cut_pct / 100) AS tp,
    count(*) FILTER (label = 1) - tp AS fn,
    count(*) FILTER (label = 0 AND abs(score) > cut_pct / 100) AS fp,
    count(*) FILTER (label = 0) - fp AS tn,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy
FROM scored, range(1, 101) cuts(cut_pct) GROUP BY model_id, cuts.cut_pct"""
