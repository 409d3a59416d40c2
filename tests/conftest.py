import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from loanbook.session import get_session
from tests.support import SMALL_TASK_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def small_tasks(configure):
    configure(SMALL_TASK_SETTINGS)


@pytest.fixture(params=["whole groups", "split groups"])
def either_route(request):
    """Run a test twice: with each group in a single task, and with large groups split across tasks."""
    if request.param == "split groups":
        request.getfixturevalue("small_tasks")
