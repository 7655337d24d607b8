"""Tests that every named query with reference SQL returns the same results as that SQL."""

import importlib
import pkgutil

import pytest

from ledgertide import plans
from tests.comparing import assert_matches_sql
from tests.samples import get_physical_plan


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        members = vars(importlib.import_module(f"{plans.__name__}.{module_info.name}"))
        for name, sql in members.items():
            if name.endswith("_SQL"):
                query = members[name.removesuffix("_SQL").lower()]
                yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert_matches_sql(result, sql, data_dir)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_physical_plan(result)
