import pytest

from optionbook.llm import frames
from optionbook.session import session_setting


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions to keep the operators' many small stages fast while still distributing rows."""
    with session_setting(spark, "spark.sql.shuffle.partitions", 3):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_route(request, monkeypatch):
    """Run a test with broadcast joins, then with shuffle joins as if every table exceeded the broadcast threshold."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
