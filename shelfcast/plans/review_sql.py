"""DuckDB SQL equivalent of ``shelfcast.plans.review``, built by substituting dates into each report's query."""

import re

from shelfcast.plans.accuracy_sql import BASELINE_BACKTEST_SQL, PEAK_DEMAND_ERRORS_SQL
from shelfcast.plans.drift_sql import DRIFT_BY_CATEGORY_SQL, TRAIN_VALIDATION_DRIFT_SQL
from shelfcast.plans.profiling_sql import TOP_CATEGORIES_BY_CITY_SQL

_REPORTS = (
    ("drift_by_category", DRIFT_BY_CATEGORY_SQL, "sum(drifted::INT)"),
    ("train_validation_drift", TRAIN_VALIDATION_DRIFT_SQL, "sum(drifted::INT)"),
    ("baseline_backtest", BASELINE_BACKTEST_SQL, "avg(rmse)"),
    (
        "peak_demand_errors",
        PEAK_DEMAND_ERRORS_SQL,
        "sum(row_count * (regime = 'peak')::INT)",
    ),
    ("top_categories_by_city", TOP_CATEGORIES_BY_CITY_SQL, "sum(units)"),
)
_STANDARD_REVIEW = " UNION ALL ".join(
    f"""SELECT DATE '2018-05-01' AS split_date, '{name}' AS report, count(*) AS row_count,
               ({headline_expr})::DOUBLE AS headline FROM ({sql})"""
    for name, sql, headline_expr in _REPORTS
)

# Maps each date literal in the default review to its replacement in the later review.
_LATER_DATES = {
    "2017-01-01": "2016-10-01",
    "2018-04-24": "2018-05-08",
    "2018-05-01": "2018-05-15",
    "2018-05-07": "2018-05-21",
    "2018-05-08": "2018-05-22",
    "2018-08-31": "2018-10-31",
    "2018-09-01": "2018-11-01",
}
_LATER_REVIEW = re.sub(
    "|".join(_LATER_DATES), lambda match: _LATER_DATES[match[0]], _STANDARD_REVIEW
)

REVIEW_REPORTS_SQL = f"{_STANDARD_REVIEW} UNION ALL {_LATER_REVIEW}"
