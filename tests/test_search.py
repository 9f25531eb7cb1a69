import contextlib
import io

import pytest
from gazetteer.operators.hierarchy import ancestor_arrays, ancestors
from tests.helpers import GOLDEN, address_rows, rows_of


def test_ancestors_any_depth_and_levels(spark):
    addr = address_rows(spark, GOLDEN)
    req = spark.createDataFrame([(1, "x", None), (2, "q", None), (3, "o", None), (4, "nope", None)],
                                "request_id long, aoguid string, currstatus int")
    chains = ancestors(req, addr)
    x = [r["id"] for r in sorted(chains.where("request_id = 1").collect(), key=lambda r: r["hop"])]
    assert x == [6, 5, 4, 3, 2, 1]
    assert rows_of(chains.where("request_id = 3"), "id") == [(10,)]
    assert chains.where("request_id = 4").count() == 0
    arrays = {r["request_id"]: r["ids"] for r in ancestor_arrays(chains).collect()}
    assert arrays[2] == [11, 12, 3, 2, 1]
