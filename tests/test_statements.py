"""Every plan that has a SQL statement of its result (a ``<NAME>_SQL`` constant
beside a function ``<name>``) is compared with it on the smallest tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import changeflow.plans
from tests.conftest import assert_same_rows, rows_of, sql_rows


def _pairs():
    found = []
    for mod in pkgutil.iter_modules(changeflow.plans.__path__):
        module = importlib.import_module(f"changeflow.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    found.append((f"{mod.name}.{fn.__name__}", fn, getattr(module, attr)))
    return sorted(found, key=lambda t: t[0])


PAIRS = _pairs()


def test_statements_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name,plan,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_plan_matches_statement(spark, small, name, plan, sql):
    assert_same_rows(rows_of(plan(spark, small)), sql_rows(small, sql))
