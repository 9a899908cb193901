"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from reelhouse.schema import RAW_SCHEMA
from reelhouse.session import WAREHOUSE_CONF, local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(4, 4, checkpoint_dir=scratch + "/checkpoints")
    session.conf.set(WAREHOUSE_CONF, scratch + "/warehouse")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def raw_frame(spark, rows):
    """A raw catalog frame from tuples in the twelve-column order."""
    return spark.createDataFrame(rows, RAW_SCHEMA)


# A small made-up catalog with one odd case per row: padded and repeated
# titles, missing and blank names, trailing commas, a zero-padded day, a
# lower-case type, an undated title and an all-stop-word description.
EDGE_ROWS = [
    ("e1", "Movie", "Alpha", "Dee One", "Ann, Bob", "India, France", "March 7, 2019", 2018, "PG",
     "90 min", "Drama, Comedy", "An action story"),
    ("e2", "Movie", " Alpha ", None, "Ann, Bob, Ann", "India", " May 15, 2019", 2019, "R",
     "150 min", "Drama", "Actions have costs"),
    ("e3", "TV Show", "Beta", None, None, None, "September 01, 2021", 2020, "TV-MA",
     "1 Season", "Drama", "Quiet days"),
    ("e4", "TV Show", "Gamma", "Dee One, Dee Two", "Bob, Cy", "France,", None, 2015, None,
     "3 Seasons", "Drama", "Long nights"),
    ("e5", "TV Show", "Action Delta", "", "", "Japan", "May 15, 2019", 2019, "TV-14",
     None, None, None),
    ("e6", "Movie", "Epsilon", "Dee One", "Zoë, ann", "Japan", "January 2, 2021", None, "PG",
     "120 min", "Comedy", "The of and"),
    ("e7", "movie", "Zeta", None, " ", "India", "January 2, 2021", 2021, "G",
     "45 min", "", "A reaction"),
]


@pytest.fixture(scope="session")
def edge_raw(spark):
    return raw_frame(spark, EDGE_ROWS)
