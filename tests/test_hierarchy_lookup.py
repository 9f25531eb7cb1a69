import contextlib
import io
import re

from pyspark.sql import functions as F

from gazetteer.functions.formatting import full_name_from_arrays
from gazetteer.operators import hierarchy as H
from gazetteer.operators import lookup as L
from tests.helpers import GOLDEN, address_rows, rows_of

# Self-parent, two-node cycle, a chain into that cycle, an orphan and a root.
LOOPS = [
    (1, "a", "a", 7, "Петля", "ул"),
    (2, "b", "c", 7, "Круг", "ул"),
    (3, "c", "b", 6, "Круг", "с"),
    (4, "d", "b", 7, "Ветка", "ул"),
    (5, "e", "gone", 7, "Сирота", "ул"),
    (6, "f", None, 1, "Корень", "обл"),
    (7, "g", "f", 3, "Район", "р-н"),
]


def test_cycles_orphans_and_roots(spark):
    addr = address_rows(spark, LOOPS)
    assert rows_of(H.cycle_check(addr), "id", "on_cycle") == [(1, True), (2, True), (3, True), (4, False)]
    assert rows_of(H.orphan_check(addr), "id") == [(5,)]
    offsets = spark.createDataFrame([("f", 3)], "aoguid string, utc_hour int")
    got = rows_of(H.region_utc_offset(addr, offsets), "id", "root_aoguid", "utc_hour")
    assert got == [(1, None, None), (2, None, None), (3, None, None), (4, None, None), (5, None, None),
                   (6, "f", 3), (7, "f", 3)]


def test_walk_matches_brute_force(spark):
    rows = GOLDEN + [(20, "z", "z", 7, "Сама", "ул")]
    addr = address_rows(spark, rows)
    full = {r["id"]: (r["full_address"], r["depth"]) for r in H.full_addresses(addr, addr).collect()}
    by_guid = {r[1]: r for r in rows}
    for r in rows:
        chain, seen, cur = [], set(), r
        while cur is not None and cur[1] not in seen:
            seen.add(cur[1])
            chain.append(f"{cur[4]} {cur[5]}")
            cur = by_guid.get(cur[2])
        assert full[r[0]] == (", ".join(reversed(chain)), len(chain))


def test_history_chain_pins_and_missing(spark):
    hist = address_rows(spark, [(1, "r", None, 1, "Регион", "обл"), (2, "s", "r", 7, "Улица", "ул"),
                                (3, "m", "nowhere", 7, "Без родителя", "ул")])
    old = address_rows(spark, [(4, "s", "r", 7, "Старая", "ул")]).withColumn("actstatus", F.lit(0).cast("smallint")) \
        .withColumn("currstatus", F.lit(1).cast("smallint")).withColumn("aoid", F.lit("aoid-old"))
    hist = hist.unionByName(old)
    req = spark.createDataFrame([(1, "s", None), (2, "s", 1), (3, "m", None), (4, "zz", None), (5, "s", 99)],
                                "request_id long, aoguid string, currstatus int")
    chain = H.history_chain(req, hist)
    got = rows_of(chain, "request_id", "hop", "formalname")
    assert (1, 0, "Улица") in got and (1, 1, "Регион") in got
    assert (2, 0, "Старая") in got and (2, 1, "Регион") in got
    assert (3, 1, None) in got
    assert (4, 0, None) in got and (5, 0, None) in got


def test_autocomplete_order(spark):
    hist = address_rows(spark, GOLDEN)
    got = [r["aoid"] for r in L.autocomplete(hist, 77, "лес").collect()]
    assert got == ["aoid-w", "aoid-s", "aoid-o", "aoid-t"]


def test_full_address_by_record_id_without_region(spark):
    hist = address_rows(spark, GOLDEN)
    req = spark.createDataFrame([(1, 77, "AOID-S")], "request_id long, region int, aoid string")
    got = L.address_lookup(req, hist, "aoid", ignore_case=True).collect()
    assert [r["fullname"] for r in got] == ["Красный р-н, Красноград г, Красный Бор с, Лесная ул"]


def test_batch_autocomplete_equals_single(spark, data_dir):
    hist = spark.read.parquet(f"{data_dir}/addrobj_hist.parquet")
    words = [(1, 77, "цен"), (2, 77, "лес"), (3, 1, "%ая"), (4, 77, "1-я сад"), (5, 16, " лесо "), (6, 77, "_ен")]
    req = spark.createDataFrame(words, "request_id long, region int, word string")
    batch = L.batch_autocomplete(req, hist)
    for rid, region, word in words:
        want = [tuple(r) for r in L.autocomplete(hist, region, word).collect()]
        got = [tuple(r)[1:] for r in batch.where(F.col("request_id") == rid).orderBy("rank").collect()]
        assert got == want, word


def test_explode_list_rules(spark):
    df = spark.createDataFrame([(1, "a,,"), (2, ","), (3, ""), (4, None), (5, "x, y")], "k long, l string")
    got = rows_of(L.explode_list(df, "k", "l"), "k", "pos", "item")
    assert got == [(1, 1, "a"), (1, 2, ""), (2, 1, ""), (5, 1, "x"), (5, 2, " y")]


def test_scoped_paths_use_actual_parents_of_the_region(spark):
    hist = address_rows(spark, [
        (1, "r", None, 1, "Край", "обл"), (2, "t", "r", 4, "Город", "г"), (3, "t", "r", 4, "Посад", "г"),
        (4, "s", "t", 7, "Улица", "ул"), (5, "i", "i", 7, "Сама", "ул"), (6, "r", None, 1, "Старый край", "обл"),
    ]).withColumn("actstatus", F.when(F.col("id") == 6, 0).otherwise(1))
    other = address_rows(spark, [(7, "u", "r", 7, "Чужая", "ул")], region="78").withColumn("actstatus", F.lit(1))
    got = rows_of(H.scoped_path(hist.unionByName(other), 2).withColumn("names", F.array_join("formalnames", "/")), "seed_id", "names")
    assert got == [(1, "Край"), (2, "Город/Край"), (3, "Посад/Край"), (4, "Улица/Город/Край"), (4, "Улица/Посад/Край"), (5, "Сама"), (7, "Чужая")]


def test_old_names_lead_to_todays_ancestors(spark):
    rows = [("r1", "r", None, "Край", 1), ("r0", "r", None, "Старый край", 0), ("s0", "s", "r", "Лесная", 0), ("s1", "s", "r", "Новая", 1), ("o", "o", "gone", "Лесная", 1)]
    hist = spark.createDataFrame([(a, g, p, 7, n, "x", s) for a, g, p, n, s in rows], "aoid string, aoguid string, parentguid string, aolevel int, formalname string, shortname string, actstatus int")
    chains = H.ancestors_by_name(hist, hist.where("formalname = 'Лесная'"))
    assert rows_of(chains, "match_aoid", "hop", "aoid") == [("o", 0, "o"), ("s0", 0, "s0"), ("s0", 1, "r1")]


def test_full_names_are_root_first_and_skip_gaps(spark):
    rows = [(1, ["Лесная", "Красноград", None], ["ул", "г", None]), (2, ["Лесная", "Бор"], [None, "с"]), (3, [], [])]
    df = spark.createDataFrame(rows, "id long, names array<string>, kinds array<string>")
    got = rows_of(df.select("id", full_name_from_arrays(F.col("names"), F.col("kinds")).alias("name")), "id", "name")
    assert got == [(1, "Красноград г, Лесная ул"), (2, "Бор с"), (3, "")]


def test_uneven_arrays_become_padded_rows(spark):
    df = spark.createDataFrame([(1, ["a", "b"], [7]), (2, [], []), (3, None, [1])], "k long, names array<string>, levels array<int>")
    got = [tuple(r) for r in H.unnest_columns(df, "k", ["names", "levels"], ["name", "level"]).orderBy("k", "pos").collect()]
    assert got == [(1, 1, "a", 7), (1, 2, "b", None)]


def test_typed_words_match_starts_of_names_and_of_words(spark):
    cases = [  # name, typed text, name starts with it, some word starts with it
        ("Лесная", "ЛЕС", True, True), ("Малая Лесная", "лес", False, True), ("Залесная", "лес", False, False), ("Лесная", "л_сн", True, False),
        ("Малая Лесная", "%лес", True, False), ("Лес.Бор", "лес.", True, False), ("Лесная", "лес.", False, False), ("1-я Садовая", "я", False, True),
    ]
    df = spark.createDataFrame(cases, "name string, word string, prefix boolean, word_prefix boolean")
    wrong = (L.prefix_match(F.col("name"), F.col("word")) != F.col("prefix")) | (L.word_prefix_match(F.col("name"), F.col("word")) != F.col("word_prefix"))
    assert df.where(wrong).collect() == []


def test_batch_autocomplete_equals_single_requests(spark):
    history = address_rows(spark, GOLDEN)
    words = ["лес", "ЛЕС", "%ная", "красный бор", "с_в", "", "нет"]
    asked = spark.createDataFrame([(i, 77, w) for i, w in enumerate(words)] + [(90, None, "лес"), (91, 1, "лес"), (92, 77, None)],
                                  "request_id long, region int, word string")
    batch = L.batch_autocomplete(asked, history, k=3)
    want = [(i, r["rank"], r["aoid"], r["fullname"]) for i, w in enumerate(words) for r in L.autocomplete(history, 77, w, k=3).orderBy("rank").collect()]
    assert rows_of(batch, "request_id", "rank", "aoid", "fullname") == want

    # Texts and parents are found once for each object and never travel with a request.
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        batch.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    assert moved and not [c for c in moved if re.search("request_id|_ask", c) and re.search("h0|fullname", c)]
