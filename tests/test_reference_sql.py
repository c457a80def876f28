"""Every job that has a ``*_SQL`` constant beside it returns what that SQL returns.

The SQL runs in DuckDB over the same Parquet tables, so the two engines must
agree value for value, on the regular tables and on the odd ones.
"""

import importlib

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir

MODULES = ["text", "index", "selection", "archive", "corpus"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"pampa.jobs.{m}")
        for name in dir(mod):
            if not name.endswith("_SQL"):
                continue
            fn = getattr(mod, name[: -len("_SQL")].lower(), None)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                out.append((name[: -len("_SQL")].lower(), fn, getattr(mod, name)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, sf, name, job, sql):
    base = data_dir(sf)
    expected = duck(base).execute(sql).df()
    assert_same(job(spark, base), expected, f"{name}@{sf}")
