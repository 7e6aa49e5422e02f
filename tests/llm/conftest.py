import pytest

from varve.llm import rows


@pytest.fixture
def without_broadcasts(settings, monkeypatch):
    """Disable broadcast joins to force the join strategies used on a large corpus."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", -1)
