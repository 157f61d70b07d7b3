"""Generate the baseline used for constraint and drift monitoring."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from wearline.operators.baseline import Baseline, profile_baseline
from wearline.operators.relational import create_literal_dataframe
from wearline.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    build_uniform_schema,
    build_schema,
)
from wearline.session import cached, generate_unique_name
from wearline.sources.baseline_documents import save_baseline
from wearline.sources.published import export_baseline_csv, read_baseline_csv

BASELINE_SCHEMA = build_schema(
    build_schema(
        feature=STRING, inferred_type=STRING, n_present=BIGINT, n_missing=BIGINT
    ),
    build_schema(completeness=DOUBLE, is_non_negative=BOOLEAN),
    build_uniform_schema(DOUBLE, ("mean", "std", "min_value", "max_value")),
    bin_counts=ArrayType(BIGINT),
)


def suggest_baseline(labelled_df: DataFrame, output_dir: str) -> None:
    """Export the label and features to CSV, profile the export, and save its statistics and constraints."""
    spark = labelled_df.sparkSession
    export_path = f"{output_dir}/{generate_unique_name('export')}"
    export_baseline_csv(labelled_df, export_path)
    with cached(read_baseline_csv(spark, export_path)) as exported_df:
        save_baseline(
            spark, profile_baseline(exported_df, exported_df.columns), output_dir
        )


def baseline_to_df(spark: SparkSession, baseline: Baseline) -> DataFrame:
    """Convert a baseline to a DataFrame with one row per feature."""
    return create_literal_dataframe(
        spark,
        [(name, *astuple(profile)) for name, profile in baseline.items()],
        BASELINE_SCHEMA,
    )
