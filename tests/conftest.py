import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_dir(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from storepulse.session import build_session

    session = build_session(
        "local[8]", app_name="storepulse-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "8g",
               # test value that the sample requests carry
               "spark.storepulse.webhook.secret": "whk-7Qm2-local-Zt4v"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
