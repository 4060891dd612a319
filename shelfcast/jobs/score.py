"""Batch scoring jobs that apply a saved model to a feature table or uploaded files without retraining."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.columns import SERIES_WEEK_KEYS
from shelfcast.functions.values import all_not_null
from shelfcast.jobs.prepare import read_model_data
from shelfcast.jobs.register import load_model
from shelfcast.models.boosting import DemandModel
from shelfcast.models.ranges import compare_with_training
from shelfcast.operators.labels import add_target, is_training
from shelfcast.operators.uploads import ACCEPTED, parse_uploads, classify_uploads
from shelfcast.settings import NEXT_WEEKS_UNITS, SPLIT_DATE, Target
from shelfcast.sources.schemas import BIGINT, DOUBLE, INT, STRING, Table, build_schema
from shelfcast.sources.tables import write_table
from shelfcast.sources.uploads import read_uploads
from shelfcast.sources.workspace import materialize

REJECTED_UPLOADS = "refused_uploads"
UPLOAD_PREDICTIONS = Table(
    "upload_predictions",
    build_schema(
        upload_id=BIGINT,
        file_name=STRING,
        row_no=INT,
        sales_amount_sum=DOUBLE,
        prediction=DOUBLE,
    ),
)


def score_table(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    target: Target = NEXT_WEEKS_UNITS,
) -> DataFrame:
    """Predict the target for every row of the model data, and write the predictions with their keys."""
    scored_df = load_model(spark, model, target).predict(read_model_data(spark, source))
    return write_table(
        scored_df.select(*SERIES_WEEK_KEYS, target.target_column, "prediction"),
        output,
        "predictions",
    )


def check_uploads(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate each uploaded file, and quarantine those that cannot be scored."""
    classified_df = materialize(classify_uploads(read_uploads(spark, source)))
    _quarantine(classified_df, output)
    return classified_df


def check_upload_ranges(
    spark: SparkSession, source: str, output: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Flag rows of accepted uploads that fall outside the training range, where tree models cannot extrapolate."""
    labelled_df = add_target(read_model_data(spark, source))
    training_df = materialize(
        labelled_df.filter(is_training(split_date) & all_not_null("target"))
    )
    uploads_df = read_uploads(spark, source)
    rejected_df = classify_uploads(uploads_df).filter(col("verdict") != ACCEPTED)
    parsed_df = parse_uploads(uploads_df.join(rejected_df, "upload_id", "left_anti"))
    return write_table(
        compare_with_training(parsed_df, training_df, ["upload_id", "row_no"]),
        output,
        "upload_ranges",
    )


def score_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    target: Target = NEXT_WEEKS_UNITS,
) -> DataFrame:
    """Predict demand for every row of the accepted uploads, and quarantine rejected files in full."""
    return score_upload_rows(
        read_uploads(spark, source), load_model(spark, model, target), output
    )


def score_upload_rows(
    uploads_df: DataFrame, model: DemandModel, output: str, **partition: object
) -> DataFrame:
    """Score a DataFrame of uploads. If ``partition`` is given, overwrite only that partition of both output tables."""
    features = {"numbers": model.encoding.numbers, "texts": model.encoding.texts}
    rejected_df = _quarantine(
        classify_uploads(uploads_df, **features), output, **partition
    )
    scored_df = model.predict(
        parse_uploads(
            uploads_df.join(rejected_df, "upload_id", "left_anti"), **features
        )
    )
    predictions_df = scored_df.select(*UPLOAD_PREDICTIONS.schema.names)
    return write_table(predictions_df, output, UPLOAD_PREDICTIONS.name, **partition)


def _quarantine(
    classified_df: DataFrame, output: str, **partition: object
) -> DataFrame:
    rejected_df = classified_df.filter(col("verdict") != ACCEPTED).drop("data_rows")
    return write_table(rejected_df, output, REJECTED_UPLOADS, **partition)
