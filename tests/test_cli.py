"""Test that each CLI command invokes its job with the correct arguments and publishes output."""

import pytest

from starsift.cli import main
from starsift.schema import TABLE_SCHEMAS
from starsift.sources.tables import table_path

COMMANDS = [
    "prepare reviews lexicon OUT --class-limit 20 --keyword story",
    "profile split_rows OUT",
    "train split_rows stop_words OUT --kinds encoder_head --trials-per-kind 1 --vectors review_vectors",
    "search split_rows stop_words OUT --kinds logreg rf --folds 2 --budget-sec 0",
    "retest split_rows model_weights OUT",
    "errors test_scores split_rows OUT",
    "top-trials search_trials OUT",
    "top-weights model_weights OUT",
    "screen score_requests OUT",
    "check-requests score_requests model_weights OUT",
    "score-requests score_requests model_weights lexicon OUT",
    "score-reviews reviews model_weights lexicon OUT --keyword story",
    "register training_runs OUT",
    "task-metrics task_events OUT",
    "model-metrics training_runs OUT 2024",
    "service-levels api_calls OUT",
    "stream-errors api_calls OUT",
    "stream-answers score_requests model_weights lexicon OUT --keyword story",
    "stream-tasks task_events OUT",
    "stream-drift split_rows split_rows OUT",
]


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_publishes_output(spark, tiny_dir, tmp_path, capsys, command):
    paths = {name: table_path(tiny_dir, name) for name in TABLE_SCHEMAS} | {
        "OUT": str(tmp_path)
    }
    assert main([paths.get(arg, arg) for arg in command.split()]) == 0
    assert main(["show", str(tmp_path)]) == 0
    assert capsys.readouterr().out.startswith(f"{tmp_path}/v000001-")
    assert main(["show", str(tmp_path), "--superseded"]) == 0
    assert not capsys.readouterr().out
