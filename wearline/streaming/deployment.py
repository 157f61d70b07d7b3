"""Serve a stored model to every fleet, capture the traffic, and monitor it for drift from the training data.

Each readings file maps to one endpoint. A deployment directory contains:

``captures.parquet``  one call per reading, with the schema of the ``captures`` table
``monitor/counts``    value counts per endpoint, feature and baseline bin
``monitor/reports``   one row per endpoint, with the drift distance of every feature
``monitor/alerts``    one row per endpoint, with its drifted features
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from wearline.functions.sql import names
from wearline.models.scoring import score
from wearline.models.store import ModelStore
from wearline.operators.baseline import count_bins
from wearline.operators.drift import compute_binned_drift
from wearline.operators.relational import aggregate
from wearline.schema import FEATURES, STRING, TABLE_SCHEMAS, build_schema
from wearline.session import cached
from wearline.sources import filesystem
from wearline.sources.partitioned import read_or_empty
from wearline.sources.tables import stream_table
from wearline.streaming.monitor import DriftMonitor
from wearline.streaming.running import for_each_batch, start
from wearline.streaming.upsert import read_groups, read_upserted, upsert

# Even healthy fleets differ in age and settings, so this is much higher than the hourly drift threshold.
FLEET_DRIFT_LIMIT = 0.5

_ENDPOINT_KEY = ["endpoint_name"]
_REPORTS_SCHEMA = build_schema(
    endpoint_name=STRING, findings=ArrayType(DriftMonitor.finding)
)
_ALERTS_SCHEMA = build_schema(endpoint_name=STRING, drifted_features=ArrayType(STRING))


@dataclass(frozen=True)
class Deployment:
    """Serves and monitors the latest version of a model that was stored with its training baseline."""

    store: ModelStore
    model_name: str
    folder: str
    drift_limit: float = FLEET_DRIFT_LIMIT

    def serve(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Score and log each streamed reading exactly once. Readings with a missing feature get a null response."""
        features_sql = ", ".join(f"string({feature})" for feature in FEATURES)
        calls = score(self.store.load(self.model_name), readings).selectExpr(
            "record_id AS capture_id",
            "filename AS endpoint_name",
            "current_timestamp() AS inference_time",
            "current_timestamp() AS written_at",
            f"array_join(array({features_sql}), ',', '') AS request",
            "string(prediction) AS response",
        )
        path = f"{self.folder}/captures.parquet"
        return start(
            readings.sparkSession,
            calls.writeStream.format("parquet").option("path", path),
            path,
            every,
        )

    def monitor(self, every: str | None = None) -> StreamingQuery:
        """Stream the capture log and update the report and alert of each endpoint with new calls."""
        baseline = self.store.baseline(self.model_name)
        monitor_dir = f"{self.folder}/monitor"

        def process_batch(calls: DataFrame, batch_id: int) -> None:
            values_expr = "posexplode(try_cast(split(request, ',') AS ARRAY<DOUBLE>)) AS (slot, value)"
            counts = count_bins(
                calls.selectExpr(*_ENDPOINT_KEY, values_expr),
                baseline,
                FEATURES,
                _ENDPOINT_KEY,
            )
            upsert(
                counts,
                f"{monitor_dir}/counts",
                [*_ENDPOINT_KEY, "slot", "bin"],
                batch_id,
                ["sum(n) AS n"],
                group=_ENDPOINT_KEY,
            )
            endpoints = calls.select(*_ENDPOINT_KEY).distinct()
            totals = read_groups(
                endpoints, f"{monitor_dir}/counts", counts.schema
            ).join(endpoints, _ENDPOINT_KEY, "left_semi")
            findings_expr = f"sort_array(collect_list(struct({names(DriftMonitor.finding.names)}))) AS findings"
            distances = compute_binned_drift(
                totals, baseline, _ENDPOINT_KEY, self.drift_limit
            )
            with cached(aggregate(distances, _ENDPOINT_KEY, findings_expr)) as reports:
                drifted_expr = "filter(findings, finding -> finding.drifted).feature AS drifted_features"
                for table, df in {
                    "reports": reports,
                    "alerts": reports.selectExpr(*_ENDPOINT_KEY, drifted_expr),
                }.items():
                    upsert(
                        df,
                        f"{monitor_dir}/{table}",
                        _ENDPOINT_KEY,
                        batch_id,
                        group=_ENDPOINT_KEY,
                    )

        filesystem.make_dirs(self.store.spark, f"{self.folder}/captures.parquet")
        return for_each_batch(
            stream_table(self.store.spark, self.folder, "captures"),
            process_batch,
            monitor_dir,
            every,
        )

    def calls(self) -> DataFrame:
        """Read the capture log."""
        return read_or_empty(
            self.store.spark,
            f"{self.folder}/captures.parquet",
            TABLE_SCHEMAS["captures"],
        )

    def drift(self) -> DataFrame:
        """Return the current drift reports, with one row per endpoint and feature that has values."""
        reports = read_upserted(
            self.store.spark, f"{self.folder}/monitor/reports", _REPORTS_SCHEMA
        )
        return reports.selectExpr(*_ENDPOINT_KEY, "inline(findings)")

    def alerts(self) -> DataFrame:
        """Return the endpoints that currently have ``drifted_features``."""
        alerts = read_upserted(
            self.store.spark, f"{self.folder}/monitor/alerts", _ALERTS_SCHEMA
        )
        return alerts.filter("size(drifted_features) > 0")
