from gazetteer.plans import sql_functions
from tests.helpers import GOLDEN, address_rows


def test_ancestors_of_a_long_chain(spark):
    rows = [(i, f"n{i}", f"n{i - 1}" if i else None, 7, "Лесная", "ул") for i in range(130)]
    sql_functions.register(spark, address_rows(spark, rows).cache(), "chain")
    found = spark.sql("SELECT hop, aoguid FROM ancestors('n129') ORDER BY hop").collect()
    assert [r.aoguid for r in found] == [f"n{i}" for i in range(129, -1, -1)]


def test_search_weight_and_arrays_from_sql(spark):
    sql_functions.register(spark, address_rows(spark, GOLDEN), "golden")
    found = spark.sql(r"SELECT id, weight FROM search_address(array(r'\mлес', r'\mсевер')) ORDER BY id").collect()
    assert [tuple(r) for r in found] == [(5, 102), (7, 101), (9, 102)]
    weights = spark.sql(r"SELECT match_weight('Красная Лесная', array(r'\mкрас', NULL, r'\mлес', 'нет')), match_weight(NULL, array('a')), match_weight('a', array(NULL))")
    assert tuple(weights.first()) == (2, None, None)
    arrays = spark.sql("SELECT * FROM ancestor_arrays('q')").collect()
    assert [(r.uuid, r.ids, r.aolevels) for r in arrays] == [("q", [11, 12, 3, 2, 1], [90, 7, 4, 3, 1])]
    assert spark.sql("SELECT * FROM ancestor_arrays('nobody')").collect() == []
