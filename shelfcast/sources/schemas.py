"""Declared schemas of the jobs' input tables. Stored tables may contain additional columns."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast.columns import (
    CATEGORY,
    MEASURES,
    NATIONAL_SUFFIX,
    NUMERIC_FEATURES,
    SERIES_KEYS,
    TREND_FEATURES,
    WEEK,
    Measure,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of the wrong type."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a ``SchemaError`` listing any required columns that are missing from ``columns``."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise SchemaError(f"{source_name} lacks required columns: {', '.join(missing)}")


class Table(NamedTuple):
    """A table definition: its name within a directory and the schema that readers expect."""

    name: str
    schema: StructType

    def extended(self, name: str, /, **columns: DataType) -> "Table":
        """Return a new table definition with ``columns`` appended to this schema."""
        return Table(name, StructType([*self.schema, *build_schema(**columns)]))


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_measure_type(measure: Measure) -> DataType:
    if measure.function in ("mean", "median") or measure.source in (
        "sales_value",
        "freight",
    ):
        return DOUBLE
    return BIGINT if measure.source == "sales_amount" else INT


_SERIES_WEEK_TYPES = {WEEK: DATE, **dict.fromkeys(SERIES_KEYS, STRING)}
_MEASURE_TYPES = {measure.name: _get_measure_type(measure) for measure in MEASURES}


def define_series_table(name: str, /, **columns: DataType) -> Table:
    """Define a table keyed by week and series."""
    return Table(name, build_schema(**_SERIES_WEEK_TYPES, **columns))


# The shop's raw exports.
ORDERS = Table(
    "shop_orders",
    build_schema(
        order_id=STRING,
        customer_id=STRING,
        order_status=STRING,
        order_purchase_timestamp=TIMESTAMP,
    ),
)
ITEMS = Table(
    "shop_order_items",
    build_schema(
        order_id=STRING, product_id=STRING, price=DOUBLE, freight_value=DOUBLE
    ),
)
PRODUCTS = Table(
    "shop_products",
    build_schema(
        product_id=STRING, product_category_name=STRING, product_weight_g=DOUBLE
    ),
)
CUSTOMERS = Table(
    "shop_customers",
    build_schema(customer_id=STRING, customer_state=STRING, customer_city=STRING),
)
SHOP_TABLES = (ORDERS, ITEMS, PRODUCTS, CUSTOMERS)

# Optional export columns that are not needed for forecasting.
OPTIONAL_EXPORT_COLUMNS = build_schema(
    order_note=STRING, exported_at=TIMESTAMP, customer_postcode=STRING
)
ORDERS_WITH_NOTES = ORDERS.extended(ORDERS.name, order_note=STRING)

ORDER_FEED = Table(
    "order_feed",
    build_schema(
        feed_id=BIGINT, received_at=TIMESTAMP, file_name=STRING, csv_line=STRING
    ),
)
EXTRA_HOLIDAYS = Table(
    "extra_holidays", build_schema(order_purchase_date=DATE, holiday=STRING)
)

# Weekly demand, as written by the preparation job and as delivered by other sales channels.
ORDERS_BY_WEEK = define_series_table("orders_by_week", **_MEASURE_TYPES)
NATIONAL_ORDERS_BY_WEEK = Table(
    "national_orders_by_week",
    build_schema(**{WEEK: DATE, CATEGORY: STRING}, **_MEASURE_TYPES),
)
WEEKLY_HISTORY = Table("weekly_history", ORDERS_BY_WEEK.schema)
NATIONAL_HISTORY = Table("national_history", NATIONAL_ORDERS_BY_WEEK.schema)

MODEL_DATA = ORDERS_BY_WEEK.extended(
    "model_data",
    **{name + NATIONAL_SUFFIX: data_type for name, data_type in _MEASURE_TYPES.items()},
    **dict.fromkeys(TREND_FEATURES, DOUBLE),
)
ISSUED_FORECASTS = define_series_table(
    "issued_forecasts", forecast=DOUBLE, method=STRING
)
VALIDATION_SNAPSHOTS = Table(
    "validation_snapshots",
    build_schema(
        split_date=DATE,
        **_SERIES_WEEK_TYPES,
        **dict.fromkeys(NUMERIC_FEATURES, DOUBLE),
        prediction=DOUBLE,
        target=DOUBLE,
    ),
)
SCORE_UPLOADS = Table(
    "score_uploads",
    build_schema(
        upload_id=BIGINT, received_at=TIMESTAMP, file_name=STRING, file_text=STRING
    ),
)
TRIAL_RUNS = Table(
    "trial_runs",
    build_schema(
        run_id=STRING,
        experiment=STRING,
        split_date=DATE,
        started_at=TIMESTAMP,
        depth=INT,
        iterations=INT,
        min_data_in_leaf=INT,
        rmse=DOUBLE,
        mape=DOUBLE,
        category_metrics=ArrayType(
            build_schema(metric_name=STRING, metric_value=DOUBLE)
        ),
        model_path=STRING,
    ),
)
