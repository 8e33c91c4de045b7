"""Lines with brackets that could close a wrapper early (deliberately malformed for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orchard.functions.json_lines import clean_line, is_single_object


@pytest.mark.parametrize(
    ("line", "accepted"),
    [('{"age":5}', True), (' {"a":{"b":[1]}} \r', True), ("{}", True), ('{"age":5}]}', False), ('{"age":5}],[{"b":2}', False),
     ('{"age":5},"x":{"b":2}', False), ('{"a":1}{"b":2}', False), ("[1]", False), ("", False)],
)
def test_exactly_one_object(spark, line, accepted):
    row = spark.createDataFrame([(line,)], "line string").select(is_single_object(clean_line(F.col("line"))).alias("ok")).first()
    assert row.ok is accepted
