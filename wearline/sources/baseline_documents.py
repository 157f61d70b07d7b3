"""Save and load a monitoring baseline as two JSON documents. Users may edit the constraints to relax or tighten them."""

import json

from pyspark.sql import SparkSession

from wearline.operators.baseline import Baseline, FeatureBaseline
from wearline.sources import filesystem

STATISTICS_FILE = "statistics.json"
CONSTRAINTS_FILE = "constraints.json"


def _build_statistics_entry(name: str, feature: FeatureBaseline) -> dict:
    return {
        "name": name,
        "inferred_type": feature.inferred_type,
        "numerical_statistics": {
            "common": {
                "num_present": feature.n_present,
                "num_missing": feature.n_missing,
            },
            "mean": feature.mean,
            "std_dev": feature.std,
            "min": feature.min_value,
            "max": feature.max_value,
            "bin_counts": feature.bin_counts,
        },
    }


def _build_constraints_entry(name: str, feature: FeatureBaseline) -> dict:
    return {
        "name": name,
        "inferred_type": feature.inferred_type,
        "completeness": feature.completeness,
        "num_constraints": {"is_non_negative": feature.is_non_negative},
    }


def _parse_feature_baseline(statistics: dict, constraints: dict) -> FeatureBaseline:
    numerical_stats = statistics["numerical_statistics"]
    return FeatureBaseline(
        inferred_type=constraints["inferred_type"],
        n_present=numerical_stats["common"]["num_present"],
        n_missing=numerical_stats["common"]["num_missing"],
        completeness=constraints["completeness"],
        is_non_negative=constraints["num_constraints"]["is_non_negative"],
        mean=numerical_stats["mean"],
        std=numerical_stats["std_dev"],
        min_value=numerical_stats["min"],
        max_value=numerical_stats["max"],
        bin_counts=tuple(numerical_stats["bin_counts"]),
    )


def save_baseline(spark: SparkSession, baseline: Baseline, baseline_dir: str) -> None:
    """Write the baseline's statistics and constraints documents to ``baseline_dir``."""
    item_count = max(
        (feature.n_present + feature.n_missing for feature in baseline.values()),
        default=0,
    )
    documents = {
        STATISTICS_FILE: {
            "dataset": {"item_count": item_count},
            "features": [_build_statistics_entry(*item) for item in baseline.items()],
        },
        CONSTRAINTS_FILE: {
            "features": [_build_constraints_entry(*item) for item in baseline.items()]
        },
    }
    for filename, document in documents.items():
        filesystem.write_text(
            spark, f"{baseline_dir}/{filename}", json.dumps(document, indent=2)
        )


def load_baseline(spark: SparkSession, baseline_dir: str) -> dict[str, FeatureBaseline]:
    """Load a baseline from the statistics and constraints documents in ``baseline_dir``."""
    statistics, constraints = (
        {
            entry["name"]: entry
            for entry in json.loads(
                filesystem.read_text(spark, f"{baseline_dir}/{filename}")
            )["features"]
        }
        for filename in (STATISTICS_FILE, CONSTRAINTS_FILE)
    )
    return {
        name: _parse_feature_baseline(entry, constraints[name])
        for name, entry in statistics.items()
    }
