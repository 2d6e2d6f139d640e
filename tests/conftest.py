import pytest

from strata.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="strata-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
