"""Each check against its reference SQL on DuckDB, on generated and deliberately odd tables."""

import pytest

from stocktally import jobs
from stocktally.operators.reference_sql import CHECK_QUERIES, render

from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECK_QUERIES)
def test_check_matches_reference_sql(spark, folder, name):
    location = data_dir(folder)
    result = getattr(jobs, name)(spark, location)
    expected = duck(location).sql(render(name))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
