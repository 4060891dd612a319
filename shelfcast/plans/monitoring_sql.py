"""DuckDB SQL equivalents of the ``shelfcast.plans.monitoring`` queries that do not need a fitted model."""

from statistics import NormalDist

from shelfcast.columns import NUMERIC_FEATURES
from shelfcast.plans.accuracy_sql import MAPE, RMSE
from shelfcast.plans.demand_sql import ROW_KEYS, SERIES_KEYS, finite
from shelfcast.plans.drift_sql import SIDES

_SCORED = f"""
SELECT *, prediction - target AS e, 100 * abs(e / nullif(target, 0)) AS ape
FROM ({SIDES})
WHERE isfinite(prediction) AND isfinite(target)
"""
_SEGMENTED = f"""
SELECT *, quantile_cont(e, 0.05) OVER (PARTITION BY side) AS low_cut,
       quantile_cont(e, 0.95) OVER (PARTITION BY side) AS high_cut,
       CASE WHEN e <= low_cut + 1e-9 THEN 'under' WHEN e >= high_cut - 1e-9 THEN 'over' ELSE 'majority' END
       AS segment
FROM ({_SCORED})
"""

PREVIEW_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY {ROW_KEYS}))::INT AS row_no, {ROW_KEYS}, sales_amount_sum, prediction, target
FROM validation_snapshots
WHERE split_date = '2018-05-01'
QUALIFY row_no <= 5
"""

SNAPSHOT_PAIR_SCAN_SQL = f"""
SELECT side, split_date, {ROW_KEYS}, {finite("sales_amount_sum")} AS sales_amount_sum,
       {finite("prediction")} AS prediction, {finite("target")} AS target,
       count(DISTINCT side) OVER (PARTITION BY {ROW_KEYS}) = 2 AS in_both
FROM ({SIDES})
"""

LOG_RUN_METRICS_SQL = f"""
WITH pairs AS (
    SELECT split_date, unnest(['', '_' || product_category_name]) AS suffix, target AS y,
           round_even(prediction, 0) AS p
    FROM validation_snapshots
    WHERE isfinite(prediction) AND isfinite(target)
)
SELECT split_date, 'rmse' || suffix AS metric_name, {RMSE} AS metric_value, count(*) AS rows_used,
       0::BIGINT AS rows_skipped
FROM pairs GROUP BY ALL
UNION ALL
SELECT split_date, 'mape' || suffix, {MAPE}, count(*) FILTER (y <> 0), count(*) FILTER (y = 0)
FROM pairs GROUP BY ALL
"""

REGRESSION_QUALITY_SQL = f"""
SELECT side, count(*) AS row_count, avg(e) AS mean_error, stddev_samp(e) AS error_std, avg(abs(e)) AS mae,
       stddev_samp(abs(e)) AS abs_error_std, max(abs(e)) AS max_abs_error, sqrt(avg(e * e)) AS rmse,
       avg(ape) AS mape, stddev_samp(ape) AS ape_std, count(*) - count(ape) AS mape_skipped,
       CASE WHEN count(DISTINCT target) > 1 THEN 1 - avg(e * e) / var_pop(target) END AS r2
FROM ({_SCORED})
GROUP BY ALL
"""

RESIDUAL_SERIES_SQL = f"""
SELECT side, order_purchase_date, count(*) AS row_count, avg(prediction) AS prediction_mean,
       avg(target) AS target_mean, avg(e) AS mean_error, avg(abs(e)) AS mae, avg(ape) AS mape
FROM ({_SCORED})
GROUP BY ALL
"""

ERROR_HISTOGRAM_SQL = f"""
WITH binned AS (
    SELECT side, e, min(e) OVER () AS lo, max(e) OVER () AS hi,
           if(hi = lo, 1, least(20, 1 + floor(20 * (e - lo) / (hi - lo))))::INT AS bin
    FROM ({_SCORED})
)
SELECT side, bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_start, lo + bin * (hi - lo) / 20 AS bin_end,
       count(e) AS row_count, count(e) / sum(count(e)) OVER (PARTITION BY side) AS row_share
FROM (SELECT *, unnest(range(1, 21))::INT AS bin FROM (SELECT DISTINCT side, lo, hi FROM binned))
LEFT JOIN binned USING (side, lo, hi, bin)
GROUP BY side, lo, hi, bin
"""

ERROR_QUANTILES_SQL = f"""
SELECT side, unnest(range(1, 100))::INT AS pct,
       unnest(quantile_cont(e, {[percent / 100 for percent in range(1, 100)]})) AS error_quantile,
       unnest({NormalDist().quantiles(100)})::DOUBLE AS normal_quantile
FROM ({_SCORED})
GROUP BY side
"""

ERROR_SEGMENTS_SQL = f"""
SELECT side, segment, low_cut, high_cut, count(*) AS row_count, avg(e) AS mean_error, stddev_samp(e) AS error_std
FROM ({_SEGMENTED})
GROUP BY ALL
"""

ERROR_BIAS_BY_FEATURE_SQL = f"""
WITH segmented AS ({_SEGMENTED})
SELECT side, segment, feature, count({finite("value")}) AS value_count, avg({finite("value")}) AS mean_value,
       NULL::VARCHAR AS top_value
FROM segmented UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(NUMERIC_FEATURES)}))
GROUP BY ALL
UNION ALL
SELECT side, segment, feature, sum(copies)::BIGINT, NULL, first(value ORDER BY copies DESC, value)
FROM (
    SELECT side, segment, feature, value, count(*) AS copies
    FROM segmented UNPIVOT (value FOR feature IN ({SERIES_KEYS}))
    GROUP BY ALL
)
GROUP BY side, segment, feature
"""
