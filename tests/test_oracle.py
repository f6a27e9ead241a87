"""Each job against its DuckDB statement, on the sf0.01 tables and on the
small table set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from claimfeatures.plans import queries as Q
from claimfeatures.plans.expected_sql import EXPECTED_SQL
from tests.compare import compare_query
from tests.conftest import data_dir, duck_for

SCALES = ["sf0.01", "odd"]
_CONS: dict[str, object] = {}


def _con(scale: str):
    if scale not in _CONS:
        _CONS[scale] = duck_for(data_dir(scale))
    return _CONS[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_sql(spark, name, scale):
    df = getattr(Q, name)(spark, data_dir(scale))
    ok, msg = compare_query(df, _con(scale), EXPECTED_SQL[name])
    assert ok, f"{name} at {scale}: {msg}"
