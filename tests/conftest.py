import contextlib
import datetime
import itertools
import os
from pathlib import Path

import pytest

from plinth.session import build_session
from plinth.sources.files import Folder
from plinth.sources.inputs import InputReader
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session tuned for tiny tables, where high parallelism and the optimizing JIT only add overhead."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster without it installed.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rules(spark, data):
    return InputReader(spark, data / "sf0.001").city_rules


@pytest.fixture(scope="session")
def amenity_rules(spark, data):
    return InputReader(spark, data / "sf0.001").amenity_rules


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_table_size(request, spark, monkeypatch):
    """Run a test twice: with default settings, and with all tables treated as too large to broadcast."""
    no_broadcast_conf = {
        "spark.plinth.broadcast.maxBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    if request.param == "shuffled":
        monkeypatch.setattr("plinth.operators.quantiles.SMALL_TABLE_BYTES", -1)
        for option, value in no_broadcast_conf.items():
            spark.conf.set(option, value)
    yield request.param
    for option in no_broadcast_conf:
        spark.conf.unset(option)
