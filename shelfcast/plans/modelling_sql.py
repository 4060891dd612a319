"""DuckDB SQL equivalents of the ``shelfcast.plans.modelling`` queries that do not need a fitted model."""

from shelfcast.columns import FEATURES, NUMERIC_FEATURES, SERIES_KEYS, WEEK
from shelfcast.plans.features_sql import BUILD_MODEL_DATA_SQL, NEXT_UNITS

_IS_NUMBER = (
    r"regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

# CTEs that parse each CSV upload into its header and one row per data field, labelled with its column name.
_UPLOAD_CELLS = r"""
lines AS (
    SELECT upload_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
    FROM (
        SELECT upload_id, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda l: l <> '') AS all_lines
        FROM score_uploads
        WHERE file_name LIKE '%.csv'
    )
), fields AS (
    SELECT upload_id, line_no, len(raw) AS width, generate_subscripts(raw, 1) AS field_no,
           regexp_replace(unnest(raw), '^"(.*)"$', '\1') AS field
    FROM (SELECT *, regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^,"])*)', 1) AS raw FROM lines)
), header AS (
    SELECT upload_id, width, field_no, field AS name FROM fields WHERE line_no = 1
), cells AS (
    FROM fields LEFT JOIN header USING (upload_id, width, field_no) WHERE line_no > 1
)
"""

VALIDATE_UPLOADS_SQL = f"""
WITH {_UPLOAD_CELLS}, good_headers AS (
    SELECT upload_id, true AS header_fits FROM header WHERE name IN {(WEEK, *FEATURES)}
    GROUP BY ALL HAVING count(*) = 154 AND count(DISTINCT name) = 154
), bodies AS (
    SELECT upload_id, count(DISTINCT line_no) AS line_count,
           bool_or(name IS NULL OR (name IN {NUMERIC_FEATURES} AND field <> '' AND NOT {_IS_NUMBER})) AS is_bad
    FROM cells
    GROUP BY ALL
)
SELECT upload_id, file_name,
       CASE WHEN file_name IS NULL OR file_text IS NULL THEN 'no_file'
            WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
            WHEN header_fits IS NULL THEN 'bad_header'
            WHEN is_bad THEN 'bad_row'
            ELSE 'accepted' END AS verdict,
       CASE WHEN verdict = 'accepted' THEN coalesce(line_count, 0) END AS data_rows
FROM score_uploads LEFT JOIN good_headers USING (upload_id) LEFT JOIN bodies USING (upload_id)
"""

_TRAINING_CELLS = ", ".join(
    [
        *(
            f"{{'name': '{name}', 'x': {name}::DOUBLE, 'level': NULL}}"
            for name in NUMERIC_FEATURES
        ),
        *(f"{{'name': '{name}', 'x': NULL, 'level': {name}}}" for name in SERIES_KEYS),
    ]
)

UPLOAD_RANGE_CHECK_SQL = f"""
WITH {_UPLOAD_CELLS}, training AS (
    FROM (SELECT *, {NEXT_UNITS} AS y FROM ({BUILD_MODEL_DATA_SQL})) WHERE {WEEK} < '2018-05-01' AND y IS NOT NULL
), seen AS (
    SELECT name, min(x) FILTER (isfinite(x)) AS low, max(x) FILTER (isfinite(x)) AS high, list(DISTINCT level) AS levels
    FROM (SELECT unnest([{_TRAINING_CELLS}], recursive := true) FROM training) GROUP BY name
)
SELECT upload_id, (line_no - 1)::INT AS row_no, (count(*) FILTER (field = ''))::INT AS empty_features,
       (count(*) FILTER (low - try_cast(field AS DOUBLE) > 1e-6))::INT AS below_range,
       (count(*) FILTER (try_cast(field AS DOUBLE) - high > 1e-6))::INT AS above_range,
       (count(*) FILTER (name IN {SERIES_KEYS} AND field <> '' AND NOT list_contains(levels, replace(field, '""', '"')))
       )::INT AS unseen_levels,
       below_range + above_range + unseen_levels > 0 AS is_outside
FROM cells JOIN seen USING (name)
WHERE upload_id IN (SELECT upload_id FROM ({VALIDATE_UPLOADS_SQL}) WHERE verdict = 'accepted')
GROUP BY upload_id, line_no
"""

INFER_UPLOAD_TYPES_SQL = f"""
WITH {_UPLOAD_CELLS}
SELECT name AS column_name, count(DISTINCT upload_id) AS file_count, count(*) FILTER (field = '') AS empty_values,
       count(*) FILTER ({_IS_NUMBER}) AS number_values,
       count(*) FILTER (field <> '' AND NOT {_IS_NUMBER}) AS text_values,
       if(text_values > 0, 'text', 'number') AS kind
FROM (SELECT upload_id, name, field FROM cells UNION ALL SELECT upload_id, name, NULL FROM header)
WHERE name <> ''
GROUP BY name
"""

SELECT_AND_REGISTER_MODEL_SQL = """
SELECT split_date, (row_number() OVER (ORDER BY split_date))::INT AS version,
       if(split_date = max(split_date) OVER (), 'Production', 'Archived') AS stage,
       run_id, model_path, depth, iterations, min_data_in_leaf, rmse, candidates
FROM (
    SELECT *, count(*) OVER (PARTITION BY split_date) AS candidates
    FROM trial_runs
    WHERE experiment = 'tuning' AND split_date IS NOT NULL AND model_path IS NOT NULL AND isfinite(rmse)
    QUALIFY row_number() OVER (PARTITION BY split_date ORDER BY rmse, run_id) = 1
)
"""

BEST_RUN_PER_CATEGORY_SQL = """
SELECT split_date, entry.metric_name[6:] AS product_category_name, count(DISTINCT run_id) AS run_count,
       first(run_id ORDER BY entry.metric_value, run_id) AS run_id, min(entry.metric_value) AS category_rmse
FROM (SELECT split_date, run_id, unnest(category_metrics) AS entry FROM trial_runs WHERE experiment = 'tuning')
WHERE split_date IS NOT NULL AND starts_with(entry.metric_name, 'rmse_') AND isfinite(entry.metric_value)
GROUP BY 1, 2
"""
