import pytest

from loanstrata.llm import rows


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast threshold, then with broadcasts disabled to simulate a large corpus."""
    if request.param == "shuffle":
        monkeypatch.setattr(rows, "BROADCAST_BYTES", -1)
