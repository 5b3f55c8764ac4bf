"""Every analysis that has reference SQL, against DuckDB on the sf0.01 and odd tables.

The runner ``run_<name>`` of one of an area's modules is compared, as an
unordered multiset of rows and with the same column names, with the result of
``<name>.sql`` from the same area run by DuckDB over the same Parquet files.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from patronage.plans import AREAS, reference_sql, reference_sql_names
from tests.compare import assert_same
from tests.conftest import tables_dir

CASES = [(area, name) for area in AREAS for name in reference_sql_names(area)]


def runner(area: str, name: str):
    package = importlib.import_module(f"patronage.plans.{area}")
    for found in pkgutil.iter_modules(package.__path__):
        module = importlib.import_module(f"patronage.plans.{area}.{found.name}")
        if hasattr(module, f"run_{name}"):
            return getattr(module, f"run_{name}")
    raise LookupError(f"{area} has no run_{name}")


@pytest.mark.parametrize(("area", "name"), CASES)
def test_matches_reference_sql(spark, duck_sf001, area, name):
    df = runner(area, name)(spark, tables_dir("sf0.01"))
    assert_same(df, duck_sf001, reference_sql(area, name))


@pytest.mark.parametrize(("area", "name"), CASES)
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, area, name):
    df = runner(area, name)(spark, tables_dir("odd"))
    assert_same(df, duck_odd, reference_sql(area, name))
