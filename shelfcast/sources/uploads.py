"""Readers for scoring uploads, stored as rows of a ``score_uploads`` table or raw files in an ``uploads`` directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.schemas import BIGINT, SCORE_UPLOADS, STRING, build_schema
from shelfcast.sources.tables import (
    create_file_stream_reader,
    table_exists,
    read_table,
    read_table_stream,
    create_small_df,
)
from shelfcast.sources.workspace import new_run_dir

UPLOAD_FOLDER = "uploads"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SKIPPED_FILE_SCHEMA = build_schema(copy_name=STRING, path=STRING, modified=BIGINT)


def read_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per upload, regardless of file name or size. A raw file's ID is a hash of its path."""
    if table_exists(spark, source, SCORE_UPLOADS):
        return read_table(spark, source, SCORE_UPLOADS)
    uploads_df = _files_to_uploads(
        spark.read.load(files.join(source, UPLOAD_FOLDER), "binaryFile")
    )
    skipped_df = read_skipped_uploads(spark, source)
    return uploads_df if skipped_df is None else uploads_df.unionByName(skipped_df)


def read_skipped_uploads(spark: SparkSession, source: str) -> DataFrame | None:
    """Read the raw files that Spark skips (empty, or named ``_*`` or ``.*``), or return ``None`` if there are none.

    The files are copied to the checkpoint directory under non-hidden names and read from there.
    """
    file_system, upload_dir = files.get_filesystem_and_path(
        spark, files.join(source, UPLOAD_FOLDER)
    )
    if table_exists(spark, source, SCORE_UPLOADS) or not file_system.exists(upload_dir):
        return None
    staging_dir = new_run_dir(spark, "uploads")
    skipped_files = []
    for status in file_system.listStatus(upload_dir):
        if status.isFile() and (
            not status.getLen() or status.getPath().getName().startswith(("_", "."))
        ):
            path = status.getPath().toString()
            copy_name = str(len(skipped_files))
            files.copy(spark, path, files.join(staging_dir, copy_name))
            skipped_files.append(
                {
                    "copy_name": copy_name,
                    "path": path,
                    "modified": status.getModificationTime(),
                }
            )
    if not skipped_files:
        return None
    contents_df = spark.read.load(staging_dir, "binaryFile").selectExpr(
        "_metadata.file_name AS copy_name", "content"
    )
    files_df = create_small_df(spark, skipped_files, _SKIPPED_FILE_SCHEMA).join(
        contents_df, "copy_name", "left"
    )
    exprs = (
        "path",
        "timestamp_millis(modified) AS modificationTime",
        "coalesce(content, X'') AS content",
    )
    return _files_to_uploads(files_df.selectExpr(*exprs))


def read_upload_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_uploads``, excluding the files handled by ``read_skipped_uploads``."""
    if table_exists(spark, source, SCORE_UPLOADS):
        return read_table_stream(spark, source, SCORE_UPLOADS, files_per_batch)
    upload_dir = files.join(source, UPLOAD_FOLDER)
    return _files_to_uploads(
        create_file_stream_reader(spark, files_per_batch).load(
            upload_dir, "binaryFile", _FILE_SCHEMA
        )
    )


def _files_to_uploads(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "xxhash64(path) AS upload_id",
        "CAST(modificationTime AS timestamp_ntz) AS received_at",
        "substring_index(path, '/', -1) AS file_name",
        "make_valid_utf8(string(content)) AS file_text",
    )
