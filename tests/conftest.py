import os
import tempfile

import pytest

from rentscope.session import OUTPUT_DIR_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", app_name="rentscope-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="rentscope-tests-")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    s.conf.set(OUTPUT_DIR_CONF, os.path.join(scratch, "tables"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="rentscope-scratch-")
