"""Update each method's accuracy metrics as forecasts and actuals arrive on separate streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import CATEGORY, SERIES_WEEK_KEYS, UNITS, WEEK
from shelfcast.functions import errors
from shelfcast.operators.accuracy import join_actuals
from shelfcast.operators.baselines import ACTUAL
from shelfcast.operators.reshape import union_by_name
from shelfcast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    ISSUED_FORECASTS,
    STRING,
    WEEKLY_HISTORY,
    Table,
    build_schema,
)
from shelfcast.sources.tables import (
    read_or_empty,
    read_table_stream,
    table_path,
    write_partitions,
    write_table,
)
from shelfcast.streaming.runner import start_stream

# Each row is either a forecast or an actual; the columns of the other record type are null.
RECEIVED_FORECASTS_AND_ACTUALS = ISSUED_FORECASTS.extended(
    "received_forecasts_and_actuals", sales_amount_sum=BIGINT, batch_id=BIGINT
)
ERROR_TOTALS = Table(
    "error_totals",
    build_schema(
        order_purchase_date=DATE,
        product_category_name=STRING,
        method=STRING,
        pairs=BIGINT,
        zero_actuals=BIGINT,
        squared_error=DOUBLE,
        percentage_error=DOUBLE,
    ),
)
METHOD_ACCURACY = Table(
    "method_accuracy",
    build_schema(
        product_category_name=STRING,
        method=STRING,
        row_count=BIGINT,
        last_week=DATE,
        rmse=DOUBLE,
        mape=DOUBLE,
        mape_skipped=BIGINT,
    ),
)


def track_accuracy(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``method_accuracy``, the RMSE and MAPE per category and method.

    A forecast may arrive any time before or after its actual. Both are partitioned by week, and each micro-batch
    recomputes the errors for its weeks, so late data is never dropped and the query itself is stateless.
    """
    received_path, totals_path = (
        table_path(output, table.name)
        for table in (RECEIVED_FORECASTS_AND_ACTUALS, ERROR_TOTALS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn("batch_id", lit(batch_id)).hint(
            "rebalance", WEEK
        )
        write_partitions(tagged_df, received_path, WEEK, "batch_id")
        weeks = [
            week for (week,) in batch_df.select(WEEK).distinct().collect()
        ]  # Safe to collect: one row per week.
        received_df = read_or_empty(
            spark, received_path, RECEIVED_FORECASTS_AND_ACTUALS.schema
        ).filter(col(WEEK).isin(weeks))
        joined_df = join_actuals(received_df, received_df)
        totals_df = joined_df.groupBy(WEEK, CATEGORY, "method").agg(
            count("*").alias("pairs"),
            errors.zero_actuals(ACTUAL).alias("zero_actuals"),
            F.sum(errors.squared_error(ACTUAL, "forecast")).alias("squared_error"),
            F.sum(errors.percentage_error(ACTUAL, "forecast")).alias(
                "percentage_error"
            ),
        )
        write_partitions(totals_df.hint("rebalance", WEEK), totals_path, WEEK)
        write_table(
            _compute_accuracy(read_or_empty(spark, totals_path, ERROR_TOTALS.schema)),
            output,
            METHOD_ACCURACY.name,
        )

    forecasts_df = read_table_stream(spark, source, ISSUED_FORECASTS, files_per_batch)
    actuals_df = read_table_stream(
        spark, source, WEEKLY_HISTORY, files_per_batch
    ).select(*SERIES_WEEK_KEYS, UNITS)
    return start_stream(
        union_by_name([forecasts_df, actuals_df]),
        "accuracy",
        output,
        process_batch,
        interval,
    )


def _compute_accuracy(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(CATEGORY, "method").agg(
        F.sum("pairs").alias("row_count"),
        F.max(WEEK).alias("last_week"),
        sqrt(F.sum("squared_error") / F.sum("pairs")).alias("rmse"),
        try_divide(
            F.sum("percentage_error"), F.sum("pairs") - F.sum("zero_actuals")
        ).alias("mape"),
        F.sum("zero_actuals").alias("mape_skipped"),
    )
