"""Fixtures for the corpus operator tests."""

import pytest

from lesionlake.plans import joins


@pytest.fixture
def without_broadcasts(monkeypatch, settings):
    """Disable broadcast joins so that queries use the same plan as on large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
