"""End-to-end audit: profile, build, validate, and check the receipts for drift from their baselines.

All output is written under one folder::

    marts/           published marts
    receipts/        receipts from the current audit
    kept_receipts/   baseline receipts, as last accepted
    progress/        checkpoint of the stages that passed in an unfinished audit
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from answergauge.frames import create_small_dataframe
from answergauge.jobs import validate
from answergauge.jobs.build import build_marts
from answergauge.jobs.recompute import recompute_marts
from answergauge.plans.models import HistoryModels
from answergauge.quality import profile
from answergauge.sources import files
from answergauge.sources.receipts import read_receipt, write_receipt
from answergauge.sources.store import Store
from answergauge.sources.tables import read_snapshot, snapshot_fingerprint

STAGES = ("profile", "build", "validate", "check_receipts")
REPORT_SCHEMA = "stage string, position int, status string, finding_count bigint"

PROFILE_RECEIPT = "source_profile.json"
VALIDATION_RECEIPT = "validation.json"
RECEIPTS = {
    PROFILE_RECEIPT: profile.RECEIPT_LEVELS,
    VALIDATION_RECEIPT: validate.RECEIPT_LEVELS,
}

# Whether a stage passed, and its number of findings.
StageResult = tuple[bool, int]


class Audit:
    """An audit of a snapshot. Each of the ``STAGES`` is a method that can also be called on its own."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = read_snapshot(spark, data_dir)
        self.folder = folder.rstrip("/")

    def run(self, stages: Sequence[str] = STAGES) -> DataFrame:
        """Run the stages in order, stopping at the first failure, and return one report row per stage.

        An interrupted audit resumes after its last successful stage if the input files are unchanged.
        A completed audit, whether it passed or failed, starts from scratch on the next run.
        """
        progress_store = Store(self.spark, f"{self.folder}/progress")
        fingerprint = snapshot_fingerprint(self.spark, self.data_dir)
        if progress_store.notes.get("input") != fingerprint:
            progress_store.notes = {"input": fingerprint, "passed": {}}
        passed_stages = progress_store.notes["passed"]

        report = dict.fromkeys(stages, ("skipped", None))
        for stage in stages:
            has_passed, finding_count = (
                (True, passed_stages[stage])
                if stage in passed_stages
                else getattr(self, stage)()
            )
            report[stage] = ("passed" if has_passed else "failed", finding_count)
            if not has_passed:
                break
            passed_stages[stage] = finding_count
            progress_store.publish()

        progress_store.notes = {}
        progress_store.publish()
        rows = [
            (stage, STAGES.index(stage) + 1, *result)
            for stage, result in report.items()
        ]
        return create_small_dataframe(self.spark, rows, REPORT_SCHEMA)

    def profile(self) -> StageResult:
        """Write the profile receipt. Findings are the types of data quality issue detected."""
        receipt = profile.source_profile(self._models)
        write_receipt(receipt, self._new(PROFILE_RECEIPT))
        return (
            True,
            receipt.where("section = 'quality_findings' and number_value > 0").count(),
        )

    def build(self) -> StageResult:
        """Publish the marts unless a check reports an error. Findings are the checks that did not pass."""
        result = build_marts(self._models, self._marts())
        return not result.is_blocked, len(result.checks) - len(
            result.checks_with("pass")
        )

    def validate(self) -> StageResult:
        """Write the validation receipt. Findings are differences from the recomputed marts."""
        published_marts = validate.read_marts(self._marts())
        validation = validate.validate_marts(
            published_marts, recompute_marts(self.raw), self._new(VALIDATION_RECEIPT)
        )
        return validation.difference_count == 0, validation.difference_count

    def check_receipts(self) -> StageResult:
        """Compare each current receipt with its baseline, or save it as the baseline if none exists."""
        drift_count = 0
        for name, levels in RECEIPTS.items():
            current = read_receipt(self.spark, self._new(name), levels)
            if files.exists(self.spark, self._kept(name)):
                baseline = read_receipt(self.spark, self._kept(name), levels)
                drift_count += validate.detect_receipt_drift(baseline, current).count()
            else:
                write_receipt(current, self._kept(name))
        return drift_count == 0, drift_count

    def accept_receipts(self) -> None:
        """Overwrite the baselines with the current receipts. Call this after reviewing the differences."""
        for name, levels in RECEIPTS.items():
            write_receipt(
                read_receipt(self.spark, self._new(name), levels), self._kept(name)
            )

    @cached_property
    def _models(self) -> HistoryModels:
        return HistoryModels.prepare(self.raw)

    def _marts(self) -> Store:
        return Store(self.spark, f"{self.folder}/marts")

    def _new(self, name: str) -> str:
        return f"{self.folder}/receipts/{name}"

    def _kept(self, name: str) -> str:
        return f"{self.folder}/kept_receipts/{name}"
