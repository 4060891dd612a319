"""DuckDB SQL equivalents of ``shelfcast.plans.drift``. ``n`` and ``m`` are the baseline and current sample sizes."""

from shelfcast.columns import MEASURE_NAMES, NUMERIC_FEATURES, SERIES_KEYS
from shelfcast.plans.demand_sql import finite

SIDES = """
SELECT *, if(split_date = '2018-05-01', 'current', 'baseline') AS side
FROM validation_snapshots
WHERE split_date IN ('2018-04-24', '2018-05-01')
"""
_SNAPSHOT_NUMERIC_COLUMNS = (*NUMERIC_FEATURES, "prediction", "target")


def _chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL for the chi-square survival function, using the lower incomplete gamma function's power series."""
    a = f"(({degrees_of_freedom}) / 2)"
    x = f"(({statistic}) / 2)"
    return f"""CASE WHEN {x} = 0 THEN 1 WHEN {x} > 2 * {a} + 100 THEN 0 WHEN {x} > 0 THEN 1 - list_sum(list_transform(
        range((3 * {x})::INT + 200), lambda k: exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1)))) END"""


def _snap_p_value(p_value: str) -> str:
    return f"if({p_value} < 1e-12, 0, {p_value})"


def _drift_tests(
    samples_sql: str,
    group_key: str = "0",
    numbers: tuple = _SNAPSHOT_NUMERIC_COLUMNS,
    texts: tuple = SERIES_KEYS,
) -> str:
    """Build SQL that computes all drift statistics and p-values per ``grp`` and column."""
    structs = [
        f"{{'name': '{c}', 'is_numeric': true, 'x': {finite(c)} + 0::DOUBLE, 't': NULL}}"
        for c in numbers
    ]
    structs += [
        f"{{'name': '{c}', 'is_numeric': false, 'x': NULL, 't': {c}}}" for c in texts
    ]
    return f"""
    WITH cells AS (
        SELECT {group_key} AS grp, side, unnest([{", ".join(structs)}], recursive := true) FROM ({samples_sql})
    ), sizes AS (
        SELECT grp, name, is_numeric,
               count(coalesce(x::VARCHAR, t)) FILTER (side = 'baseline') AS n,
               count(coalesce(x::VARCHAR, t)) FILTER (side = 'current') AS m,
               stddev_pop(x) FILTER (side = 'baseline') AS spread
        FROM cells GROUP BY ALL
    ), counts AS (
        SELECT grp, name, x, t, count(*) FILTER (side = 'baseline') AS b, count(*) FILTER (side = 'current') AS c
        FROM cells WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY ALL
    ), steps AS (
        SELECT *, b / nullif(n, 0) AS sb, c / nullif(m, 0) AS sc, (b + c) / (n + m) AS q,
               abs(sum(b) OVER w / nullif(n, 0) - sum(c) OVER w / nullif(m, 0)) AS gap,
               coalesce(lead(x) OVER w - x, 0) AS width
        FROM sizes LEFT JOIN counts USING (grp, name)
        WINDOW w AS (PARTITION BY grp, name ORDER BY x)
    ), statistics AS (
        SELECT grp, name AS column_name, n AS baseline_count, m AS current_count, count(b) AS levels,
               count(*) FILTER (b = 0) AS new_levels, n > 0 AND m > 0 AS is_testable, is_numeric,
               is_numeric AND levels > 5 AS is_continuous,
               max(gap) AS d, d * d * n * m / (n + m) AS d2, sum(gap * width) AS distance,
               distance / greatest(spread, 0.001) AS wasserstein,
               CASE WHEN is_testable AND new_levels = 0 THEN sum((c - sb * m) ^ 2 / (sb * m)) END AS raw_chi,
               if(raw_chi < 1e-9, 0, raw_chi) AS chi,
               CASE WHEN NOT is_testable THEN NULL WHEN levels = 1 THEN 0
                    ELSE min(abs(sb - sc) / sqrt(q * (1 - q) * (1 / n + 1 / m))) END AS z,
               CASE WHEN is_testable THEN sqrt(abs(sum(
                   CASE WHEN sb > 0 THEN sb * ln(2 * sb / (sb + sc)) ELSE 0 END
                 + CASE WHEN sc > 0 THEN sc * ln(2 * sc / (sb + sc)) ELSE 0 END)) / 2) END AS jensen_shannon
        FROM steps
        GROUP BY grp, name, is_numeric, n, m, spread
    ), tails AS (
        SELECT *, CASE WHEN d2 < 0.001 THEN 1 ELSE 2 * list_sum(list_transform(
                      range(1, 300), lambda k: (-1) ^ (k - 1) * exp(-2 * k * k * d2))) END AS ks_tail,
               if(is_testable AND new_levels > 0, 0, {_chi_square_tail("chi", "levels - 1")}) AS chi_tail,
               {_chi_square_tail("z * z", "1")} AS z_tail
        FROM statistics
    )
    SELECT *, {_snap_p_value("ks_tail")} AS ks, {_snap_p_value("chi_tail")} AS chi_square, {_snap_p_value("z_tail")} AS z_test
    FROM tails
    """


def _drift_verdicts(tests_sql: str) -> str:
    return f"""
    SELECT grp, column_name, baseline_count, current_count, levels,
           CASE WHEN NOT is_testable THEN 'none'
                WHEN is_continuous THEN if(baseline_count <= 1000, 'ks', 'wasserstein')
                WHEN baseline_count > 1000 THEN 'jensen_shannon'
                ELSE if(levels <= 2, 'z_test', 'chi_square') END AS test_name,
           CASE test_name WHEN 'ks' THEN ks WHEN 'wasserstein' THEN wasserstein WHEN 'z_test' THEN z_test
                WHEN 'jensen_shannon' THEN jensen_shannon WHEN 'chi_square' THEN chi_square END AS score,
           if(test_name IN ('wasserstein', 'jensen_shannon'), score >= 0.1, score < 0.05) IS TRUE AS drifted
    FROM ({tests_sql})
    """


_COUNTS = "column_name, baseline_count, current_count"

DRIFT_KS_SQL = f"""
SELECT {_COUNTS}, d AS statistic, ks AS p_value, (ks < 0.05) IS TRUE AS drifted
FROM ({_drift_tests(SIDES)}) WHERE is_numeric
"""

DRIFT_WASSERSTEIN_SQL = f"""
SELECT {_COUNTS}, distance, wasserstein AS statistic, (wasserstein >= 0.1) IS TRUE AS drifted
FROM ({_drift_tests(SIDES)}) WHERE is_numeric
"""

DRIFT_CHI_SQUARE_SQL = f"""
SELECT {_COUNTS}, levels, new_levels, chi AS statistic, chi_square AS p_value, (p_value < 0.05) IS TRUE AS drifted
FROM ({_drift_tests(SIDES)}) WHERE NOT is_continuous
"""

DRIFT_Z_TEST_SQL = f"""
SELECT {_COUNTS}, levels, z AS statistic, z_test AS p_value, (z_test < 0.05) IS TRUE AS drifted
FROM ({_drift_tests(SIDES)}) WHERE levels <= 2
"""

DRIFT_JENSEN_SHANNON_SQL = f"""
SELECT {_COUNTS}, levels, jensen_shannon AS statistic, (jensen_shannon >= 0.1) IS TRUE AS drifted
FROM ({_drift_tests(SIDES)}) WHERE NOT is_continuous
"""

COLUMN_DRIFT_REPORT_SQL = (
    f"SELECT * EXCLUDE grp FROM ({_drift_verdicts(_drift_tests(SIDES))})"
)

DRIFT_BY_CATEGORY_SQL = f"""
SELECT * RENAME (grp AS product_category_name)
FROM ({_drift_verdicts(_drift_tests(SIDES, "product_category_name", texts=("customer_state", "customer_city")))})
"""

_TRAINING_AND_HOLDOUT = """
SELECT *, if(order_purchase_date < '2018-05-01', 'baseline', 'current') AS side
FROM weekly_history
WHERE order_purchase_date NOT BETWEEN '2018-05-01' AND '2018-05-07'
"""

TRAIN_VALIDATION_DRIFT_SQL = f"""
SELECT * EXCLUDE grp FROM ({_drift_verdicts(_drift_tests(_TRAINING_AND_HOLDOUT, numbers=MEASURE_NAMES))})
"""

_ALL_PAIRS = """
SELECT *, 'current' AS side FROM validation_snapshots
UNION ALL
SELECT * REPLACE (split_date + 7 AS split_date), 'baseline' FROM validation_snapshots
"""
_PAIR_SIZES = f"""
SELECT split_date, split_date - 7 AS baseline_date, count(*) FILTER (side = 'current') AS current_rows,
       count(*) FILTER (side = 'baseline') AS baseline_rows
FROM ({_ALL_PAIRS})
GROUP BY ALL
HAVING current_rows > 0 AND baseline_rows > 0
"""

DRIFT_GAUGES_SQL = f"""
SELECT *, 100 * drifted_columns / column_count AS drift_share, (drift_share >= 50)::INT AS dataset_drift
FROM ({_PAIR_SIZES})
JOIN (
    SELECT grp AS split_date, count(*)::INT AS column_count, (count(*) FILTER (drifted))::INT AS drifted_columns
    FROM ({_drift_verdicts(_drift_tests(_ALL_PAIRS, "split_date"))})
    GROUP BY grp
) USING (split_date)
"""

DRIFT_ALERTS_SQL = f"""
WITH verdicts AS MATERIALIZED (
    SELECT split_date, column_name, test_name, score, drifted
    FROM ({_PAIR_SIZES}) JOIN ({_drift_verdicts(_drift_tests(_ALL_PAIRS, "split_date"))}) ON grp = split_date
), checks AS (
    FROM verdicts
    UNION ALL
    SELECT split_date, 'dataset', 'share', 100 * avg(drifted::INT) AS share, share >= 50 FROM verdicts GROUP BY 1
), drifting AS (
    SELECT *, (SELECT min(split_date) FROM checks calm
               WHERE NOT calm.drifted AND calm.column_name = own.column_name AND calm.split_date > own.split_date
              ) AS resolved_on
    FROM checks own WHERE drifted
)
SELECT column_name, min(split_date) AS opened_on, max(split_date) AS last_seen, count(*)::INT AS check_count,
       resolved_on, arg_min(test_name, split_date) AS test_name, arg_min(score, split_date) AS score
FROM drifting GROUP BY column_name, resolved_on
"""

_BASELINE_CURRENT_STRUCTS = ", ".join(
    f"{{'column_name': '{c}', 'b': {finite('earlier.' + c)}, 'c': {finite('later.' + c)}}}"
    for c in (*NUMERIC_FEATURES, "target")
)

SNAPSHOT_RESTATEMENTS_SQL = f"""
WITH cells AS (
    SELECT later.split_date, true AS is_shared, unnest([{_BASELINE_CURRENT_STRUCTS}], recursive := true)
    FROM validation_snapshots later JOIN validation_snapshots earlier USING (order_purchase_date, {", ".join(SERIES_KEYS)})
    WHERE earlier.split_date + 7 = later.split_date
)
SELECT split_date, column_name, count(is_shared) AS shared_rows, count(b) FILTER (c IS NULL) AS lost_values,
       count(c) FILTER (b IS NULL) AS gained_values, count(*) FILTER (b <> c) AS changed_values,
       median(c / b) FILTER (b <> c AND b <> 0) AS median_ratio
FROM (SELECT split_date, unnest({[*NUMERIC_FEATURES, "target"]}) AS column_name FROM ({_PAIR_SIZES}))
LEFT JOIN cells USING (split_date, column_name)
GROUP BY ALL
"""

# Exact maximum CDF differences, which ``approx_numeric_drift`` estimates.
EXACT_NUMERIC_GAPS_SQL = f"""
SELECT split_date, {_COUNTS}, d AS gap
FROM ({_PAIR_SIZES}) JOIN ({_drift_tests(_ALL_PAIRS, "split_date")}) ON grp = split_date
WHERE is_numeric
"""
