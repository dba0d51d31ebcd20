import pytest

from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force large-data code paths on small inputs: disable auto-broadcast and salt skewed keys."""
    monkeypatch.setattr("tickstream.operators.joins.FEWEST_ROWS_PER_LANE", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
