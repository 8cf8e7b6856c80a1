"""Tests for the training job, retraining and the end-to-end workflow."""

import json
from pathlib import Path

import numpy as np
import pytest
from starsift.jobs.retest import retest_model
from starsift.jobs.score import Scorer
from starsift.jobs.workflow import Flags
from starsift.operators.requests import (
    filter_accepted,
    build_model_inputs,
    parse_requests,
)
from starsift.sources.tables import load
from tests.support import frame, write_table


def test_flags_are_parsed_from_strings():
    flags = Flags.parse(
        {"inject": " Yes ", "drift": "ON", "force_train": "no", "validate": "2"}
    )
    assert flags == Flags(validate=False, inject=True, drift=True)
