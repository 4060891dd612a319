"""Encode feature columns as the dense numeric vectors required by Spark's tree models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, zeroifnull

from shelfcast.functions import sql_text
from shelfcast.functions.sql_text import quoted
from shelfcast.operators.labels import TRAIN, VALIDATION
from shelfcast.operators.reshape import (
    broadcast_if_small,
    melt,
    melt_numbers,
    column_name_at_position,
    numeric_columns,
    union_by_name,
    text_columns,
)
from shelfcast.sources import files
from shelfcast.sources.schemas import (
    DOUBLE,
    STRING,
    SchemaError,
    Table,
    require_columns,
    build_schema,
)
from shelfcast.sources.tables import table_path, write_table
from shelfcast.sources.workspace import materialize

# Replaces null and non-finite numbers. It is lower than any real value, so a single split isolates it.
MISSING_VALUE_SENTINEL = -1e30

# Smoothing weight: each level's code is shrunk towards the global mean as if it had this many extra rows at that mean.
PRIOR_ROWS = 20

LEVEL_CODES = Table(
    "level_codes", build_schema(feature=STRING, level=STRING, code=DOUBLE)
)


@dataclass(frozen=True)
class FeatureEncoding:
    """Smoothed target encoding for categorical features. Unseen and null levels get the global mean.

    Codes are joined from a lookup table, so cardinality is unbounded. Levels are counted per feature, so
    low-cardinality features such as category and state are still broadcast however many cities there are.
    """

    texts: list[str]
    numbers: list[str]
    labelled_rows: int
    mean_label: float
    level_counts: dict[str, int]
    level_codes: DataFrame

    @property
    def features(self) -> list[str]:
        """Feature names in vector order."""
        return self.texts + self.numbers

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label: str = "target"
    ) -> "FeatureEncoding":
        """Fit the encoding on training data. String columns are categorical; all others must be numeric."""
        require_columns(train_df.columns, [*features, label], "the training data")
        categorical_features = [
            name for name in text_columns(train_df) if name in features
        ]
        numeric_features = [
            name for name in features if name not in categorical_features
        ]
        train_df = train_df.select(*map(quoted, [*categorical_features, label]))
        labelled_rows, mean_label = train_df.agg(
            count(label), zeroifnull(avg(label))
        ).first()
        smoothed_mean = (F.sum(label) + PRIOR_ROWS * mean_label) / (
            count(label) + PRIOR_ROWS
        )
        level_codes = materialize(
            melt(train_df, [label], categorical_features, "string")
            .dropna()
            .groupBy(
                column_name_at_position(categorical_features).alias("feature"),
                col("value").alias("level"),
            )
            .agg(smoothed_mean.alias("code"))
        )
        level_counts = dict.fromkeys(categorical_features, 0) | dict(
            level_codes.groupBy("feature").count().collect()
        )
        return cls(
            categorical_features,
            numeric_features,
            labelled_rows,
            mean_label,
            level_counts,
            level_codes,
        )

    def check(self, df: DataFrame) -> None:
        """Raise a ``SchemaError`` listing any features that are missing or have the wrong type."""
        require_columns(df.columns, self.features, "the model input")
        string_names = set(text_columns(df))
        numeric_names = set(numeric_columns(df))
        type_errors = [
            f"{name} (must be text)" for name in self.texts if name not in string_names
        ]
        type_errors += [
            f"{name} (must be a number)"
            for name in self.numbers
            if name not in numeric_names
        ]
        if type_errors:
            raise SchemaError(
                f"the model input has columns of the wrong type: {', '.join(type_errors)}"
            )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, a vector of finite numbers. No rows are dropped."""
        return self.add_arrays(df).withColumn("features", array_to_vector("features"))

    def add_arrays(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a plain array, at about half the cost of the vector that ``transform`` builds."""
        self.check(df)
        # Pack numeric features first so the joins below don't carry 150 columns that the caller rarely keeps.
        # Use one expression per column, which Spark compiles; a lambda over the array would be interpreted.
        numeric_exprs = (
            sql_text.finite_or_default(
                f"double({quoted(name)})", f"{MISSING_VALUE_SENTINEL!r}D"
            )
            for name in self.numbers
        )
        df = df.withColumn(
            "features", expr(f"CAST({sql_text.array(numeric_exprs)} AS array<double>)")
        )
        encoded_df, code_columns = self.add_level_codes(df)
        codes_sql = sql_text.array(
            f"coalesce({code_column}, {self.mean_label!r}D)"
            for code_column in code_columns
        )
        return encoded_df.withColumn(
            "features", expr(f"concat({codes_sql}, features)")
        ).drop(*code_columns)

    def add_level_codes(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Join each categorical feature's code (null if unseen). Return the DataFrame and the new column names."""
        code_columns = [f"level_code_{index}" for index in range(len(self.texts))]
        for name, code_column in zip(self.texts, code_columns):
            lookup_df = self.level_codes.filter(f"feature = {sql_text.literal(name)}")
            lookup_df = lookup_df.selectExpr(
                "level AS encoded_level", f"code AS {code_column}"
            )
            join_condition = expr(f"{quoted(name)} = encoded_level")
            df = df.join(
                broadcast_if_small(lookup_df, self.level_counts[name]),
                join_condition,
                "left",
            ).drop("encoded_level")
        return df, code_columns

    def save(self, folder: str) -> None:
        """Save the feature metadata and level codes."""
        write_table(self.level_codes, folder, LEVEL_CODES.name)
        metadata = {
            name: value for name, value in vars(self).items() if name != "level_codes"
        }
        files.write_json(
            self.level_codes.sparkSession, files.join(folder, "encoding.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureEncoding":
        """Load an encoding written by ``save``."""
        metadata = files.read_json(spark, files.join(folder, "encoding.json"))
        if metadata is None:
            raise FileNotFoundError(f"{folder} holds no saved feature encoding")
        level_codes = spark.read.schema(LEVEL_CODES.schema).parquet(
            table_path(folder, LEVEL_CODES.name)
        )
        return cls(**metadata, level_codes=level_codes)

    def coverage(self, split_df: DataFrame) -> DataFrame:
        """Count nulls per feature and ``split``, plus training levels and unseen-level rows for categoricals."""
        split_counts = [
            expr(f"count_if(split = '{split}') AS {split}")
            for split in (TRAIN, VALIDATION)
        ]
        null_counts = [
            expr(f"sum(IF(is_null, {split}, 0)) AS {split}_nulls")
            for split in (TRAIN, VALIDATION)
        ]
        is_null = expr("value IS NULL AS is_null")
        categorical_stats_df = (
            melt(split_df, ["split"], self.texts, "string")
            .groupBy("position", "value", is_null)
            .agg(*split_counts)
            .groupBy(
                column_name_at_position(self.texts).alias("feature"),
                lit("categorical").alias("kind"),
            )
            .agg(
                *null_counts,
                expr(f"count_if(NOT is_null AND {TRAIN} > 0) AS train_levels"),
                expr(
                    f"sum(IF(NOT is_null AND {TRAIN} = 0, {VALIDATION}, 0)) AS unseen_rows"
                ),
            )
        )
        numeric_stats_df = (
            melt_numbers(split_df, ["split"], self.numbers)
            .groupBy("position", is_null)
            .agg(*split_counts)
            .groupBy(
                column_name_at_position(self.numbers).alias("feature"),
                lit("numeric").alias("kind"),
            )
            .agg(*null_counts)
        )
        return union_by_name([categorical_stats_df, numeric_stats_df])
