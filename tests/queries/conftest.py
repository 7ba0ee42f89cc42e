"""Running analyses for the tests. Small jobs mostly wait on planning, so several run side by side."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from tests.support.compare import collect_rows
from tests.support.world import World

_MAX_CONCURRENT_QUERIES = 4
_DOCS_PATH = Path(__file__).resolve().parents[2] / "docs" / "analyses.md"

# The names and types of the columns that the documentation promises for each analysis.
DOCUMENTED_COLUMNS = dict(
    re.findall(
        r"^\| `(\w+)` \|.*\| `(.*)` \|$",
        _DOCS_PATH.read_text(encoding="utf-8"),
        re.MULTILINE,
    )
)


@pytest.fixture(scope="session")
def world(request) -> World:
    """The dataset on which analyses are compared with brute force."""
    name = request.config.getoption("--dataset")
    return (
        World(request.getfixturevalue("data_root") / name)
        if name
        else request.getfixturevalue("awkward")
    )


@pytest.fixture(scope="session")
def run_all(spark):
    """Run analyses on a folder; gives a function that returns the rows, or raises the error, of each."""

    def run_all(queries, folder, broadcast=True):
        def rows(query):
            session = spark.newSession()
            if not broadcast:
                session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            result = query(session, str(folder))
            assert (
                ", ".join(f"{name} {kind}" for name, kind in result.dtypes)
                == DOCUMENTED_COLUMNS[query.__name__]
            )
            return collect_rows(result)

        with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
            outcomes = {query: pool.submit(rows, query) for query in queries}
        return lambda query: outcomes.pop(query).result()

    return run_all
