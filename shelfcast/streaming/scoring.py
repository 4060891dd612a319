"""Score uploaded feature files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.register import load_model
from shelfcast.jobs.score import score_upload_rows
from shelfcast.settings import NEXT_WEEKS_UNITS, Target
from shelfcast.sources.uploads import read_skipped_uploads, read_upload_stream
from shelfcast.streaming.runner import start_stream

SKIPPED_UPLOADS_BATCH_ID = -1


def score_arriving_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    target: Target = NEXT_WEEKS_UNITS,
) -> StreamingQuery:
    """Start a stream that scores each upload exactly once with a saved model and quarantines invalid files.

    Each micro-batch writes its own partition of ``upload_predictions`` and ``refused_uploads``. Files that Spark's
    file source skips share one extra partition, which is overwritten at startup and with every batch.
    """
    loaded_model = load_model(spark, model, target)

    def score_skipped_uploads() -> None:
        if (skipped_df := read_skipped_uploads(spark, source)) is not None:
            score_upload_rows(
                skipped_df, loaded_model, output, batch_id=SKIPPED_UPLOADS_BATCH_ID
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        score_upload_rows(batch_df, loaded_model, output, batch_id=batch_id)
        score_skipped_uploads()

    score_skipped_uploads()
    return start_stream(
        read_upload_stream(spark, source, files_per_batch),
        "scoring",
        output,
        process_batch,
        interval,
    )
