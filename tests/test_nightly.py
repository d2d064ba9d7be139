"""The nightly cycle from landed responses to predictions."""

from __future__ import annotations

import pytest

from forgesight.ml.registry import training_run_log
from forgesight.plans import nightly
from forgesight.plans.base_tables import adopt_base_tables
from forgesight.queries import summaries
from forgesight.queries.models_sql import METRICS_AFTER_LOAD
from forgesight.sources import TableFolder
from tests.support import AS_OF, assert_same_rows, collect_rows, run_sql, values


def stop(*arguments):
    raise OSError("power cut")


def test_a_stopped_cycle_resumes_at_its_unfinished_stage(
    spark, store, awkward_dir, monkeypatch
):
    landing = TableFolder(spark, awkward_dir)
    adopt_base_tables(store, landing)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(nightly, "score_repositories", stop)
        nightly.run_nightly_cycle(landing, store, AS_OF)

    for finished in ("load_responses", "refresh_within", "train_within"):
        monkeypatch.setattr(nightly, finished, stop)
    report = nightly.run_nightly_cycle(landing, store, AS_OF)
    assert_same_rows(
        report.drop("predicted_stars"), run_sql(awkward_dir, METRICS_AFTER_LOAD)
    )
    assert None not in values(report, "predicted_stars")
    assert values(training_run_log(store), "version") == [1]


def test_a_cycle_without_any_data_ends_cleanly(spark, empty_dir):
    assert collect_rows(summaries.nightly_cycle(spark, empty_dir)) == []
