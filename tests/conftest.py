import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a non-UTC time zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def generated():
    """Return the generated input tables at scale factor 0.01."""
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["generated", "odd", "empty"])
def tables(request, tmp_path_factory):
    """Parametrize tests over generated, handwritten edge-case and empty input tables."""
    if request.param == "generated":
        return request.getfixturevalue("generated")
    folder = tmp_path_factory.mktemp(request.param)
    edge_cases = samples.EDGE_CASE_TABLES
    samples.write_tables(
        folder, edge_cases if request.param == "odd" else dict.fromkeys(edge_cases, [])
    )
    return InputTables(folder)
