"""Every named query with reference SQL returns exactly what DuckDB computes from that SQL."""

import pytest

from basketry.plans import queries
from basketry.plans.reference_sql import reference_sql, reference_sql_names
from compare import assert_same_rows, data_dir

NAMES = [n for n in reference_sql_names() if hasattr(queries, n)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_equals_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(queries, name)(spark, folder), reference_sql(name), folder)
