import os
import tempfile

import pytest

from debtcast.plans import jobs
from debtcast.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="debtcast-tests-")
    s = local_session(cores=8, shuffle_partitions=8, app="debtcast-tests", checkpoint_dir=os.path.join(scratch, "ckpt"))
    s.sparkContext.setLogLevel("ERROR")
    jobs.share_models()
    yield s
    s.stop()
