import os
import tempfile

import pytest

from airtrace.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="airtrace-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture()
def workdir(spark):
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="airtrace-test-")
