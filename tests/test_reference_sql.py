"""Every job with a fixed result equals its reference SQL, run by DuckDB, at sf0.01."""

from __future__ import annotations

import pytest

from kelvin.plans import (
                           text,
                          user_functions)
from tests.helpers import duck, spark_rows


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_sql_forms_equal_expression_forms(spark, sf01):
    assert spark_rows(user_functions.hash_code_udf_sql(spark, sf01)) == \
        spark_rows(user_functions.hash_code_udf(spark, sf01))
    a = user_functions.avg_temperature_udf_sql(spark, sf01)
    b = user_functions.avg_temperature_udf(spark, sf01)
    assert {r.id: round(r.avg_temp, 6) if r.avg_temp is not None else None for r in a.collect()} \
        == {r.id: round(r.avg_temp, 6) if r.avg_temp is not None else None for r in b.collect()}
