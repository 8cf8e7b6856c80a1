"""Command-line interface with one subcommand per job. Exits with status 1 if a job reports a failure."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession

from starsift.jobs import (
    drift,
    encode,
    evaluate,
    history,
    ingest,
    prepare,
    reports,
    retest,
    score,
    train,
    validate,
)
from starsift.jobs.workflow import STAGES, Flags, StageResult, Workflow
from starsift.ml.classifiers import CLASSIFIERS
from starsift.ml.search import SearchPlan
from starsift.operators.validation import PREPARED_RULES
from starsift.runtime import build_session
from starsift.schema import TABLE_SCHEMAS
from starsift.sources.splits import read_splits
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_stream, read_table
from starsift.streaming import scoring, service
from starsift.streaming.drift import running_drift
from starsift.streaming.live import LiveTable
from starsift.streaming.tasks import task_states

_OPTIONS: dict[str, dict[str, Any]] = {
    "force": {"action": "store_true", "help": "run even if the output exists"},
    "class-limit": {"type": int, "help": "the most reviews to keep per rating"},
    "keyword": {
        "help": "the word that keyword_freq counts; the same for preparing and for scoring"
    },
    "report": {"help": "a JSON file to write all findings to"},
    "prepared": {
        "action": "store_const",
        "dest": "rules",
        "const": PREPARED_RULES,
        "help": "also allow and check the words, vectors and ratios of prepared splits",
    },
    "new-data": {"help": "a table to compare with train in place of the test split"},
    "threshold": {
        "type": float,
        "help": "the stability index above which a feature has drifted",
    },
    "ignore": {"help": "features to leave out, separated by commas"},
    "histograms": {
        "action": "store_true",
        "help": "also write the tables behind the drift plots",
    },
    "open-ended": {
        "action": "store_true",
        "help": "count values beyond the training range in the outer bins",
    },
    "examples": {"help": "a table with the texts of the examples"},
    "vectors": {
        "help": "the output of the encode job, which the kind encoder_head needs"
    },
    "kinds": {
        "nargs": "+",
        "choices": sorted(CLASSIFIERS),
        "help": "the model kinds to search",
    },
    "trials-per-kind": {"type": int},
    "folds": {
        "type": int,
        "help": "cross-validate trials on train rather than scoring them on val",
    },
    "budget-sec": {"type": float, "help": "the time after which no new trial starts"},
    "stop-after": {"choices": STAGES},
    "flags": {
        "nargs": "+",
        "metavar": "NAME=TEXT",
        "help": ", ".join(f.name for f in fields(Flags)),
    },
    "superseded": {
        "action": "store_true",
        "help": "list the folders that are no longer needed",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute', rather than catching up once"
    },
    "files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "state-partitions": {
        "type": int,
        "help": "the tasks that share the state; fixed by the first start",
    },
    "horizon": {
        "help": "forget state, and drop calls, older than this, such as '3 hours'"
    },
}
_STREAMING_OPTIONS = "every files-per-batch"
_SEARCH_OPTIONS = "kinds trials-per-kind folds budget-sec"


def _register_models(spark: SparkSession, runs: str, registry: str) -> None:
    """Register the new best models from the training runs."""
    history.register_runs(
        read_table(spark, runs, TABLE_SCHEMAS["training_runs"]), registry
    )


def _upsert_task_metrics(spark: SparkSession, events: str, table: str) -> None:
    """Upsert task events into the table of latest task states."""
    history.merge_task_events(
        read_table(spark, events, TABLE_SCHEMAS["task_events"]), table
    )


def _append_model_metrics(
    spark: SparkSession, runs: str, table: str, load: str
) -> None:
    """Append summary metrics for training runs. Idempotent per load name."""
    history.append_run_metrics(
        read_table(spark, runs, TABLE_SCHEMAS["training_runs"]), table, load
    )


def _run_workflow(
    spark: SparkSession,
    flags: Sequence[str] = (),
    stop_after: str = STAGES[-1],
    **settings: Any,
) -> list[StageResult]:
    """Run all stages from ingestion to model publishing, skipping completed stages."""
    raw_flags = dict(flag.split("=", 1) for flag in flags)
    results = Workflow(spark, **settings).run(Flags.parse(raw_flags), stop_after)
    for result in results:
        print(f"{result.stage}\t{result.status}\t{result.duration_sec:.1f} s")
    return results


def _show_outputs(spark: SparkSession, output: str, superseded: bool = False) -> None:
    """List the current files and tables in a job's output folder."""
    store = VersionedStore(spark, output)
    for path in store.superseded() if superseded else store.entries().values():
        print(path)


def _make_stream_command(
    build_table: Callable[..., LiveTable], table: str, **loaders: Callable[..., Any]
) -> Callable[..., None]:
    """Create a command that runs a streaming table. Each loader builds one argument from the remaining CLI arguments."""

    def run(
        spark: SparkSession,
        source: str,
        folder: str,
        every: str | None = None,
        **kwargs: Any,
    ) -> None:
        stream = read_stream(
            spark, source, TABLE_SCHEMAS[table], kwargs.pop("files_per_batch", None)
        )
        state_partitions = kwargs.pop("state_partitions", None)
        arguments = {
            name: load(spark, **kwargs) for name, load in loaders.items()
        } or kwargs
        build_table(stream, folder=folder, **arguments).run(every, state_partitions)

    run.__doc__ = build_table.__doc__
    return run


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("starsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable,
        paths: str,
        options: str = "",
        is_success: Callable = lambda _: True,
    ) -> None:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for path in paths.split():
            command.add_argument(path)
        for option in options.split():
            command.add_argument(f"--{option}", **_OPTIONS[option])
        command.set_defaults(job=job, ok=is_success)

    add_command(
        "workflow",
        _run_workflow,
        "export lexicon stop_words folder",
        f"flags stop-after class-limit {_SEARCH_OPTIONS}",
        is_success=lambda results: results[-1].status != "failed",
    )
    add_command("ingest", ingest.ingest_reviews, "export table", "force")
    add_command(
        "prepare",
        prepare.prepare_splits,
        "reviews lexicon dataset",
        "class-limit keyword force",
    )
    add_command(
        "validate",
        validate.validate_dataset,
        "dataset",
        "report prepared",
        is_success=lambda result: result.all_valid,
    )
    add_command("profile", reports.report_profile, "dataset output")
    add_command(
        "inject",
        drift.inject_drift,
        "dataset",
        is_success=lambda result: result.status != "error",
    )
    add_command(
        "drift",
        drift.monitor_drift,
        "dataset baseline output",
        "new-data threshold ignore histograms open-ended",
    )
    add_command("encode", encode.encode_dataset, "dataset model tokenizer output")
    add_command(
        "search",
        train.search_by_folds,
        "dataset stop_words output",
        f"vectors {_SEARCH_OPTIONS}",
    )
    add_command(
        "train",
        train.train_and_publish,
        "dataset stop_words output",
        f"force vectors {_SEARCH_OPTIONS}",
    )
    add_command(
        "retrain",
        train.retrain_if_drifted,
        "dataset stop_words output drift_output",
        f"new-data threshold {_SEARCH_OPTIONS}",
    )
    add_command("evaluate", evaluate.evaluate_models, "scores output", "examples")
    add_command("retest", retest.retest_model, "dataset model output")
    add_command("errors", reports.report_errors, "scores examples output")
    add_command("top-trials", reports.report_top_trials, "search_trials output")
    add_command("top-weights", reports.report_top_weights, "model_weights output")
    add_command("screen", score.screen_requests, "requests output")
    add_command("check-requests", score.check_requests, "requests model output")
    add_command(
        "score-requests",
        score.score_requests,
        "requests model lexicon output",
        "keyword",
    )
    add_command(
        "score-reviews",
        score.score_review_table,
        "reviews model lexicon output",
        "keyword",
    )
    add_command("register", _register_models, "runs registry")
    add_command("task-metrics", _upsert_task_metrics, "events table")
    add_command("model-metrics", _append_model_metrics, "runs table load")
    add_command("service-levels", reports.report_service_levels, "calls output")

    for name, build_table in {
        "stream-rates": service.request_rates,
        "stream-errors": service.error_mix,
        "stream-alerts": service.alerts,
        "stream-labels": service.label_distribution,
    }.items():
        add_command(
            name,
            _make_stream_command(build_table, "api_calls"),
            "source folder",
            f"{_STREAMING_OPTIONS} horizon state-partitions",
        )
    answers_command = _make_stream_command(
        scoring.answers, "score_requests", scorer=score.Scorer.load
    )
    add_command(
        "stream-answers",
        answers_command,
        "source model lexicon folder",
        f"{_STREAMING_OPTIONS} keyword",
    )
    add_command(
        "stream-tasks",
        _make_stream_command(task_states, "task_events"),
        "source folder",
        _STREAMING_OPTIONS,
    )
    drift_command = _make_stream_command(
        running_drift,
        "split_rows",
        train=lambda spark, dataset: read_splits(spark, dataset)["train"],
    )
    add_command(
        "stream-drift", drift_command, "source dataset folder", _STREAMING_OPTIONS
    )
    add_command("show", _show_outputs, "output", "superseded")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    is_success = arguments.pop("ok")
    if search_options := {
        f.name: arguments.pop(f.name) for f in fields(SearchPlan) if f.name in arguments
    }:
        arguments["plan"] = SearchPlan(**search_options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    return 0 if is_success(job(spark, **arguments)) else 1
