import pytest

from basketry.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
