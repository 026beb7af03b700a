import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from acuity.session import build_session

    session = build_session(
        app="acuity-tests", master="local[8]", shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="acuity-ckpt-", dir="/tmp"),
        extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="acuity-wh-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
