"""Paths to the jobs' CSV inputs within a folder of tables."""

from __future__ import annotations

from trialworks.jobs.holdout import TrainTestFiles
from trialworks.schema import CONNECTION_SCHEMA
from trialworks.sources.catalog import (
    ATTRIBUTE_LINES,
    CONNECTION_LINES,
    TEST_LINES,
    TRAIN_LINES,
)


def csv_paths(folder: str) -> tuple[str, str]:
    """Return the paths to the raw connection lines and their schema file."""
    return CONNECTION_LINES.path_in(folder), ATTRIBUTE_LINES.path_in(folder)


def train_test_files(folder: str) -> TrainTestFiles:
    """Return the input files of the predefined train/test split."""
    n_fields = len(CONNECTION_SCHEMA.columns)
    return TrainTestFiles(
        TRAIN_LINES.path_in(folder), TEST_LINES.path_in(folder), n_fields
    )
