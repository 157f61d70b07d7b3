"""Hourly checks of captured calls against a baseline.

A monitor maintains additive counts per endpoint and hour. Each batch adds its previously unseen calls, and the
affected hours are re-evaluated from their counts. The current hour therefore has a report immediately, late calls
update their hour's report, and no payload is parsed twice. A monitor directory contains:

``seen``     the IDs of the calls already counted, partitioned by inference hour
``counts``   the running counts
``reports``  one JSON document per endpoint and hour
``alerts``   one row per endpoint and hour
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from wearline.functions.clock import hour_partition_columns, hour_start
from wearline.functions.sql import names
from wearline.operators.baseline import Baseline
from wearline.operators.constraints import count_defects, find_violations
from wearline.operators.drift import (
    DRIFT_THRESHOLD,
    compute_binned_drift,
    count_request_bins,
)
from wearline.operators.relational import aggregate
from wearline.operators.reports import DRIFT_CHECK, ENDPOINT_HOUR_KEY, count_violations
from wearline.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    HOUR_COLUMNS,
    HOUR_FIELDS,
    STRING,
    TIMESTAMP,
    build_uniform_schema,
    build_schema,
)
from wearline.session import cached
from wearline.sources.partitioned import (
    create_partitioned_writer,
    get_partition_paths,
    read_or_empty,
    read_partitions,
    replacing,
)
from wearline.streaming.capture import (
    ENDPOINT_PARTITION_COLUMNS,
    with_endpoint_partitions,
)
from wearline.streaming.running import for_each_batch
from wearline.streaming.upsert import read_groups, read_upserted, upsert

_SEEN_CAPTURES_SCHEMA = build_schema(
    build_schema(capture_id=BIGINT), HOUR_FIELDS, batch=BIGINT
)
_REPORT_HEADER_FIELDS = build_schema(
    endpoint_name=STRING, hour_start=TIMESTAMP, report_id=BIGINT
)
ALERTS_SCHEMA = build_schema(
    _REPORT_HEADER_FIELDS,
    build_uniform_schema(BIGINT, ("n_violations", "n_features", "n_drift")),
    retrain=BOOLEAN,
)


@dataclass(frozen=True)
class HourlyMonitor(ABC):
    """Base class that manages monitor state and reports. Subclasses implement ``count`` and ``check``."""

    baseline: Baseline
    folder: str

    count_keys: ClassVar[Sequence[str]]
    finding: ClassVar[StructType]
    # SQL expression that converts the ``findings`` array into a report's list of violations.
    violations: ClassVar[str]

    @abstractmethod
    def count(self, calls: DataFrame) -> DataFrame:
        """Return additive counts per endpoint, hour and ``count_keys``."""

    @abstractmethod
    def check(self, counts: DataFrame) -> DataFrame:
        """Evaluate each hour's total counts and return rows with the endpoint, hour and ``finding`` columns."""

    def start(self, captures: DataFrame, every: str | None = None) -> StreamingQuery:
        """Monitor a stream of captured calls."""
        calls = captures.selectExpr(
            "capture_id",
            "endpoint_name",
            f"{hour_start('inference_time')} AS hour_start",
            "request",
        )
        return for_each_batch(calls, self._process, self.folder, every)

    def findings(self, spark: SparkSession) -> DataFrame:
        """Return the findings of all current reports."""
        schema = build_schema(_REPORT_HEADER_FIELDS, findings=ArrayType(self.finding))
        reports = read_or_empty(spark, f"{self.folder}/reports", schema, "json")
        return reports.selectExpr(*ENDPOINT_HOUR_KEY, "inline(findings)")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Return one row per endpoint and hour whose current report has violations."""
        return read_upserted(spark, f"{self.folder}/alerts", ALERTS_SCHEMA).filter(
            "retrain"
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        counts_path = f"{self.folder}/counts"
        keys = [*ENDPOINT_HOUR_KEY, *self.count_keys]
        with cached(self._unseen(batch, batch_id)) as calls:
            capture_ids = calls.selectExpr(
                "capture_id", *HOUR_COLUMNS, f"{batch_id}L AS batch"
            )
            replacing(
                create_partitioned_writer(capture_ids, [*HOUR_COLUMNS, "batch"])
            ).parquet(f"{self.folder}/seen")
            counts = self.count(calls)
            sum_exprs = [
                f"sum({column}) AS {column}"
                for column in counts.columns
                if column not in keys
            ]
            upsert(
                counts, counts_path, keys, batch_id, sum_exprs, group=ENDPOINT_HOUR_KEY
            )
            endpoint_hours = calls.select(*ENDPOINT_HOUR_KEY).distinct()
            self._report(
                endpoint_hours,
                read_groups(endpoint_hours, counts_path, counts.schema),
                batch_id,
            )

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate calls by ``capture_id``, both within the batch and against earlier batches."""
        batch_with_hours = batch.selectExpr("*", *hour_partition_columns("hour_start"))
        calls = batch_with_hours.dropDuplicates(["capture_id"])
        if batch_id == 0:
            return calls
        seen_ids = read_partitions(
            batch.sparkSession,
            f"{self.folder}/seen",
            _SEEN_CAPTURES_SCHEMA,
            get_partition_paths(batch_with_hours, HOUR_COLUMNS),
        )
        return calls.join(
            seen_ids.filter(f"batch < {batch_id}"), "capture_id", "left_anti"
        )

    def _report(
        self, endpoint_hours: DataFrame, counts: DataFrame, batch_id: int
    ) -> None:
        """Overwrite the reports and alerts for ``endpoint_hours``, even when the new report has no findings."""
        findings = aggregate(
            self.check(
                counts.join(endpoint_hours, list(ENDPOINT_HOUR_KEY), "left_semi")
            ),
            ENDPOINT_HOUR_KEY,
            f"sort_array(collect_list(struct({names(self.finding.names)}))) AS findings",
        )
        reports = (
            endpoint_hours.join(findings, list(ENDPOINT_HOUR_KEY), "left")
            .selectExpr(
                *ENDPOINT_HOUR_KEY,
                f"{batch_id}L AS report_id",
                "coalesce(findings, array()) AS findings",
            )
            .selectExpr("*", f"{self.violations} AS violations")
        )
        with cached(reports):
            reports_with_partitions = with_endpoint_partitions(reports, "hour_start")
            replacing(
                create_partitioned_writer(
                    reports_with_partitions, ENDPOINT_PARTITION_COLUMNS
                )
            ).json(f"{self.folder}/reports")
            upsert(
                count_violations(reports),
                f"{self.folder}/alerts",
                ENDPOINT_HOUR_KEY,
                batch_id,
                group=ENDPOINT_HOUR_KEY,
            )


class ConstraintMonitor(HourlyMonitor):
    """Reports request lines with the wrong field count, and fields that are empty, of the wrong type or negative."""

    count_keys = ("slot",)
    finding = build_schema(
        feature=STRING, check_name=STRING, n_failed=BIGINT, n_lines=BIGINT
    )
    violations = """transform(findings, finding -> struct(
        finding.feature AS feature_name,
        concat(finding.check_name, '_check') AS constraint_check_type,
        concat(finding.n_failed, ' of ', finding.n_lines, ' lines fail') AS description))"""

    def count(self, calls: DataFrame) -> DataFrame:
        return count_defects(calls, ENDPOINT_HOUR_KEY)

    def check(self, counts: DataFrame) -> DataFrame:
        return find_violations(counts, self.baseline, ENDPOINT_HOUR_KEY)


@dataclass(frozen=True)
class DriftMonitor(HourlyMonitor):
    """Reports each feature's distance from the baseline distribution."""

    threshold: float = DRIFT_THRESHOLD

    count_keys = ("slot", "bin")
    finding = build_schema(
        feature=STRING, n_values=BIGINT, distance=DOUBLE, drifted=BOOLEAN
    )
    violations = f"""transform(filter(findings, finding -> finding.drifted), finding -> struct(
        finding.feature AS feature_name,
        '{DRIFT_CHECK}' AS constraint_check_type,
        concat('distance ', round(finding.distance, 4), ' from the baseline') AS description))"""

    def count(self, calls: DataFrame) -> DataFrame:
        return count_request_bins(calls, self.baseline, ENDPOINT_HOUR_KEY)

    def check(self, counts: DataFrame) -> DataFrame:
        return compute_binned_drift(
            counts, self.baseline, ENDPOINT_HOUR_KEY, self.threshold
        )
