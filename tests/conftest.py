import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from leakaudit.session import build_session, ensure_checkpoint_dir

    scratch = tempfile.mkdtemp(prefix="leakaudit-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.leakaudit.output.dir": scratch + "/out"})
    ensure_checkpoint_dir(session, scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
