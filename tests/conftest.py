import os
import uuid
from functools import partial
from pathlib import Path

import pytest

from spoolhouse.operators.enrich import FactorLookups
from spoolhouse.session import build_session
from spoolhouse.sources.control import control_frame
from spoolhouse.sources.lake import LakeTable
from tests.awkward import write_edge_case_tables, write_tables
from tests.support import lower_hot_key_threshold


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # The tables are tiny, so tests run fastest with only the JVM's C1 compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Duser.timezone=UTC"
    )
    session = build_session(
        "spoolhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to expose results that wrongly depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""
    return partial(control_frame, spark)


@pytest.fixture(scope="session")
def lookups(frame) -> FactorLookups:
    sizes = frame([(2.375, '2"'), (4.5, "4"), (4.5, "5")], "od_in double, nps string")
    bands = [(0.1, 0.2, 1.0), (0.2, 0.3, 1.5)]
    return FactorLookups(
        sizes,
        frame(bands, "wall_min_in double, wall_max_in double, wall_factor double"),
    )


@pytest.fixture
def tiny_hot_keys(monkeypatch):
    lower_hot_key_threshold(monkeypatch)


@pytest.fixture
def table(spark, tmp_path) -> LakeTable:
    return LakeTable(spark, str(tmp_path / "table"))


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def folder(request, tmp_path_factory) -> Path:
    """Return a directory of all input tables for the realistic, edge-case or empty dataset."""
    if request.param == "awkward":
        return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return request.getfixturevalue("data_dir") / request.param
