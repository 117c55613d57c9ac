import os
import tempfile

import pytest

from reelkit.session import build_session


# The jobs must not depend on the settings that build_session recommends.
SPARK_DEFAULTS = {"spark.sql.execution.arrow.pyspark.enabled": "false"}


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelkit-tests-")
    session = build_session("local[8]", 8, checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra_conf={"spark.driver.memory": "8g", **SPARK_DEFAULTS})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
