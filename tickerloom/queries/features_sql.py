"""DuckDB reference SQL for the feature queries."""

from tickerloom.queries.inputs_sql import (
    BARS_CTE,
    CLEANED_CTE,
    CUTOFF,
    FEATURE_LIST,
    FEATURE_SELECT_LIST,
    MERGED_CTE,
    POINT_IN_TIME_CTE,
    REPORTS_ASOF_CTE,
    STRIP,
    format_each,
)
from tickerloom.schemas import FEATURES, LOGISTIC_FEATURES

MERGE_SOURCES = f"WITH {MERGED_CTE} SELECT * FROM merged"
FEATURE_TABLE_BUILD = f"WITH {MERGED_CTE} SELECT {FEATURE_SELECT_LIST} FROM features"
LATEST_FEATURES = f"WITH {MERGED_CTE} SELECT * FROM latest"
TRAINING_SET_BUILD = f"WITH {MERGED_CTE} SELECT * FROM examples"
JOIN_REPORTS_ASOF = f"WITH {REPORTS_ASOF_CTE} SELECT * FROM reported"
FEATURE_TABLE_ASOF = (
    f"WITH {POINT_IN_TIME_CTE} SELECT {FEATURE_SELECT_LIST} FROM point_in_time"
)

LOGISTIC_SET_BUILD = f"""
WITH {CLEANED_CTE},
joined AS (
    SELECT p.*, f.*, e.* EXCLUDE (symbol),
        close / nullif(lag(close) OVER w, 0) - 1 AS ret_1,
        close / nullif(lag(close, 3) OVER w, 0) - 1 AS ret_3,
        avg(close) OVER five AS ma5, stddev_samp(close) OVER five AS std5,
        coalesce(abs(lead(close) OVER w / nullif(close, 0) - 1) > 0.01, false)::INT AS label
    FROM prices_clean p
    LEFT JOIN fundamentals_clean f
        ON p.symbol = {STRIP.format("f.ticker_symbol")} AND date = period_ending::TIMESTAMP
    LEFT JOIN esg_ratings_clean e ON p.symbol = {STRIP.format("e.symbol")}
    WINDOW w AS (PARTITION BY p.symbol ORDER BY date, price_id, report_id, rating_id),
        five AS (w ROWS 4 PRECEDING)
    QUALIFY count(close) OVER five = 5 AND ret_1 + ret_3 IS NOT NULL)
SELECT price_id, report_id, rating_id, symbol, date,
    {format_each("coalesce({0}, median({0}) OVER ()) AS {0}", LOGISTIC_FEATURES)}, label
FROM joined"""

FEATURE_DRIFT_REPORT = f"""
WITH {POINT_IN_TIME_CTE},
cells AS (
    SELECT if(date < {CUTOFF}, NULL, date_trunc('month', date)::DATE) AS month,
        unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_LIST}]) AS value
    FROM point_in_time),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list_sort(list(value)) AS sorted
        FROM cells WHERE month IS NULL GROUP BY 1)),
counts AS (
    SELECT feature, month, count(*) AS n,
        [{format_each("count(*) FILTER (bin = {0})", "0123456789")}] AS bins
    FROM (
        SELECT *, len([e FOR e IN edges IF value - e > 1e-9]) AS bin
        FROM cells JOIN deciles USING (feature))
    GROUP BY feature, month),
shares AS (SELECT *, [(c + 0.5) / (n + 5) FOR c IN bins] AS p FROM counts)
SELECT feature, m.month, b.n AS n_base, m.n, b.bins AS base_counts, m.bins AS month_counts,
    list_sum([(m.p[k] - b.p[k]) * ln(m.p[k] / b.p[k]) FOR k IN range(1, 11)]) AS psi
FROM shares m JOIN shares b USING (feature) WHERE b.month IS NULL AND m.month IS NOT NULL"""

FEATURE_PROFILE_BY_LABEL = f"""
WITH {POINT_IN_TIME_CTE}
SELECT feature, count(*) FILTER (label = 0) AS n_hold, count(*) FILTER (label = 1) AS n_action,
    favg(value) FILTER (label = 0) AS mean_hold, stddev_pop(value) FILTER (label = 0) AS sd_hold,
    favg(value) FILTER (label = 1) AS mean_action,
    stddev_pop(value) FILTER (label = 1) AS sd_action,
    nullif(corr(value, label), 'NaN') AS correlation
FROM (
    SELECT label, unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_LIST}]) AS value
    FROM point_in_time WHERE label IS NOT NULL)
GROUP BY feature"""

FEATURE_ROW_ATTRITION = f"""
WITH {MERGED_CTE},
copies AS (
    SELECT price_id, count(*) AS n, max(report_id) AS report_id, max(rating_id) AS rating_id
    FROM merged GROUP BY 1),
fates AS (
    SELECT price_id, symbol, n, CASE
        WHEN n IS NULL THEN 'outlier'
        WHEN report_id IS NULL THEN 'no_report'
        WHEN rating_id IS NULL THEN 'no_rating'
        WHEN price_id NOT IN (SELECT price_id FROM features) THEN 'incomplete'
        WHEN price_id NOT IN (SELECT price_id FROM examples) THEN 'unlabelled'
        ELSE 'trained' END AS fate
    FROM prices LEFT JOIN copies USING (price_id))
SELECT fate, count(price_id) AS n_prices, count(DISTINCT symbol) AS n_symbols,
    coalesce(sum(n), 0)::BIGINT AS n_merged
FROM (
    SELECT unnest(['outlier', 'no_report', 'no_rating', 'incomplete', 'unlabelled', 'trained'])
    AS fate
) LEFT JOIN fates USING (fate)
GROUP BY fate"""

LABEL_DISTORTION_AUDIT = f"""
WITH {MERGED_CTE}, {BARS_CTE}
SELECT e.symbol, count(*) AS n_pairs, count(DISTINCT price_id) AS n_prices,
    count(*) FILTER (e.label > l.label) AS false_action,
    count(*) FILTER (e.label < l.label) AS false_hold,
    (false_action + false_hold) / n_pairs AS disagreement
FROM examples e JOIN labelled l USING (price_id) GROUP BY 1"""
