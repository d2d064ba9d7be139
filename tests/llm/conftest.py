from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from forgesight.llm.runtime import prepare_executors

# Disable Hypothesis timing checks: Spark's load on the machine makes example timings unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(spark):
    """Prepare the shared session's executors for tests that call operator internals directly."""
    prepare_executors(spark)
    return spark
