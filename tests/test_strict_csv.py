"""Strict catalog reading checks whole rows, whatever a query selects."""

from __future__ import annotations

import os

import pytest

from orchard.sources.files import read_products_csv


@pytest.mark.parametrize("bad", ["x7,Tea", "7,Tea,extra", "7"])
def test_a_bad_row_fails_a_one_column_query(spark, out_dir, bad):
    path = os.path.join(out_dir, "products.csv")
    with open(path, "w") as f:
        f.write(f"1,Coffee\n{bad}\n2,\"Milk, whole\"\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_products_csv(spark, path).select("product_name").collect()
