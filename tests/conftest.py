import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from vestis.session import local_session
    scratch = tempfile.mkdtemp(prefix="vestis-tests-")
    session = local_session(cores=4, shuffle_partitions=4, app="vestis-tests")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "ckpt"))
    session.conf.set("vestis.store.root", os.path.join(scratch, "store"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="vestis-case-")
