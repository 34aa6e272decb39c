import pytest

from spoolhouse.llm import frames


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default broadcast threshold and with broadcasting disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
