from __future__ import annotations

import pytest

from oddspend.session import build_session
from tests.odd_rows import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, to verify that results do not depend on it."""
    session = build_session(
        "oddspend-tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small tables plus handwritten edge-case rows."""
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))
