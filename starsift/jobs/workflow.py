"""End-to-end workflow from the raw export to a published model, restartable at any point.

Stages exchange data through a shared directory. Output is only considered complete once it is
published, so a restart reruns exactly the stage that was interrupted.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import SparkSession

from starsift.bounded import create_small_dataframe
from starsift.jobs.drift import inject_drift, monitor_drift
from starsift.jobs.history import task_table
from starsift.jobs.ingest import ingest_reviews
from starsift.jobs.prepare import prepare_splits
from starsift.jobs.train import train_and_publish
from starsift.jobs.validate import validate_dataset
from starsift.ml.search import SearchPlan
from starsift.operators.reviews import MAX_ROWS_PER_CLASS
from starsift.operators.tasks import events_to_states
from starsift.operators.validation import PREPARED_RULES
from starsift.schema import TABLE_SCHEMAS
from starsift.sources.store import VersionedStore

log = logging.getLogger(__name__)

STAGES = ("ingest", "prepare", "validate", "inject", "drift", "train")
# String values that enable a flag.
TRUTHY_STRINGS = ("1", "true", "yes", "y", "on")


@dataclass(frozen=True)
class Flags:
    validate: bool = True
    inject: bool = False
    drift: bool = False
    force_ingest: bool = False
    force_prepare: bool = False
    force_train: bool = False

    @classmethod
    def parse(cls, raw_flags: Mapping[str, str]) -> Flags:
        """Parse string flags passed by a scheduler, ignoring case and surrounding whitespace in the values."""
        return cls(
            **{
                name: value.strip().lower() in TRUTHY_STRINGS
                for name, value in raw_flags.items()
            }
        )


class StageResult(NamedTuple):
    stage: str
    status: str
    n_rows: int | None
    duration_sec: float
    ended_at: datetime


class StageFailed(RuntimeError):
    """Raised when a stage completes with a result that must stop the workflow."""


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Workflow:
    """Paths and settings for one execution. Running the same instance again retries that execution."""

    spark: SparkSession
    export: str
    lexicon: str
    stop_words: str
    folder: str
    plan: SearchPlan = SearchPlan()
    class_limit: int = MAX_ROWS_PER_CLASS
    name: str = "rating_workflow"
    execution_date: datetime = field(default_factory=_utc_now)
    _row_counts: dict[frozenset[str], int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def run(
        self, flags: Flags = Flags(), stop_after: str = STAGES[-1]
    ) -> list[StageResult]:
        """Run the stages in order until one fails, and record each in ``task_metrics``."""
        stage_fns = (
            self._ingest,
            self._prepare,
            self._validate,
            self._inject,
            self._drift,
            self._train,
        )
        results: list[StageResult] = []
        for stage, stage_fn in zip(STAGES[: STAGES.index(stop_after) + 1], stage_fns):
            result = self._run_stage(stage, stage_fn, flags)
            results.append(result)
            # Skipped stages finish immediately, so their metrics are written with the next stage's.
            if result.status != "skipped" or stage == stop_after:
                self._record(results)
            if result.status == "failed":
                break
        return results

    def _run_stage(
        self, stage: str, stage_fn: Callable[[Flags], bool], flags: Flags
    ) -> StageResult:
        start_time, n_rows = time.monotonic(), None
        try:
            status = "done" if stage_fn(flags) else "skipped"
            if table := {"ingest": "reviews", "prepare": "splits"}.get(stage):
                n_rows = self._stored_rows(table)
        except Exception:
            log.exception("Stage %s failed.", stage)
            status = "failed"
        return StageResult(
            stage, status, n_rows, time.monotonic() - start_time, _utc_now()
        )

    def _published(self, table: str) -> frozenset[str]:
        return frozenset(
            VersionedStore(self.spark, self.path(table)).entries().values()
        )

    def _stored_rows(self, table: str) -> int:
        """Return a table's row count, cached per execution because published directories are immutable."""
        published_paths = self._published(table)
        if published_paths not in self._row_counts:
            self._row_counts[published_paths] = (
                VersionedStore(self.spark, self.path(table)).read("overall int").count()
            )
        return self._row_counts[published_paths]

    def _ingest(self, flags: Flags) -> bool:
        return ingest_reviews(
            self.spark, self.export, self.path("reviews"), flags.force_ingest
        )

    def _prepare(self, flags: Flags) -> bool:
        result = prepare_splits(
            self.spark,
            self.path("reviews"),
            self.lexicon,
            self.path("splits"),
            self.class_limit,
            flags.force_prepare,
            validate=False,
        )
        if result is not None:
            self._row_counts[self._published("splits")] = result.n_balanced
        return result is not None

    def _validate(self, flags: Flags) -> bool:
        if flags.validate:
            result = validate_dataset(
                self.spark,
                self.path("splits"),
                self.path("validation.json"),
                PREPARED_RULES,
            )
            if not result.all_valid:
                raise StageFailed(f"The splits have errors: {result.errors}")
        return flags.validate

    def _inject(self, flags: Flags) -> bool:
        if (
            inject_drift(self.spark, self.path("splits"), flags.inject).status
            == "error"
        ):
            raise StageFailed("There is no test split to shift.")
        return flags.inject

    def _drift(self, flags: Flags) -> bool:
        if flags.drift:
            monitor_drift(
                self.spark, self.path("splits"), self.path("model"), self.path("drift")
            )
        return flags.drift

    def _train(self, flags: Flags) -> bool:
        dataset_path = self.path("splits")
        output_path = self.path("model")
        result = train_and_publish(
            self.spark,
            dataset_path,
            self.stop_words,
            output_path,
            self.plan,
            flags.force_train,
        )
        return result is not None

    def _record(self, results: list[StageResult]) -> None:
        events = [
            (
                event_id,
                self.name,
                result.stage,
                self.execution_date,
                Decimal(f"{result.duration_sec:.3f}"),
                "success" if result.status == "done" else result.status,
                result.ended_at,
            )
            for event_id, result in enumerate(results)
        ]
        states_df = events_to_states(
            create_small_dataframe(self.spark, events, TABLE_SCHEMAS["task_events"])
        )
        task_table(self.spark, self.path("task_metrics")).merge(states_df)
