"""Territories, changes, corrections and the name index against plain Python. All rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from gazetteer.operators import changes, correction, name_index, territory
from gazetteer.plans import changes as change_jobs
from gazetteer.plans import ingest
from gazetteer.schema import ADDRESS_NAMES
from gazetteer.sources.tables import read_table
from tests.helpers import address_rows


def made_tree(seed, n=60):
    rng = random.Random(seed)
    rows = [(k, f"g{k}", rng.choice([None, "missing", *[f"g{rng.randrange(max(k, 1))}"] * 6]), rng.choice([1, 4, 7]), rng.choice(["Ash", "Elm Hill", " oak", "  ", "Hill"]), "st") for k in range(n)]
    loops = {1: "g1", 2: "g3", 3: "g2", 4: "g5", 5: "g6", 6: "g4"}
    return [(k, g, loops.get(k, p), *more) for k, g, p, *more in rows]


def chain_of(row, by_guid):
    chain = [row]
    while (up := by_guid.get(chain[-1][2])) and up not in chain:
        chain.append(up)
    return chain


@pytest.mark.parametrize("seed", range(3))
def test_summary_and_codes_equal_a_walk_from_every_row(spark, seed):
    rows = made_tree(seed)
    by_guid, rng = {r[1]: r for r in rows}, random.Random(seed)
    live = {r[0]: rng.random() < 0.7 for r in rows}
    codes = {r[0]: rng.choice([None, "", " ", f"c{r[0]}"]) for r in rows}
    extra = spark.createDataFrame([(k, live[k], codes[k]) for k in live], "id long, _live boolean, _code string")
    frame = address_rows(spark, rows).join(extra, "id").withColumns({"livestatus": F.col("_live"), "postalcode": F.col("_code")}).select(*ADDRESS_NAMES)
    counts, inherited = {}, {}
    for row in rows:
        chain = chain_of(row, by_guid)
        for upper in chain[1:]:
            n, alive = counts.get((upper[0], row[3]), (0, 0))
            counts[upper[0], row[3]] = n + 1, alive + live[row[0]]
        inherited[row[0]] = next(((codes[m[0]], m[0]) for m in chain if (codes[m[0]] or "").strip()), (None, None))
    found = {(r.id, r.level): (r.objects, r.live_objects) for r in territory.territory_summary(frame).collect()}
    assert found == counts
    assert {r.id: (r.postalcode, r.postalcode_from) for r in territory.inherited_codes(frame).collect()} == inherited


@pytest.mark.parametrize("seed", range(2))
def test_lines_find_the_rows_they_name(spark, seed):
    rows = made_tree(seed, 40)
    by_guid = {r[1]: r for r in rows}
    plain = lambda r: " ".join(r[4].lower().split())

    def ways(names):  # every choice of ancestors, as line -> fewest left out
        found = {names[0]: 0}
        for name in names[1:]:
            more = {}
            for line, skipped in found.items():
                for text, left_out in ((f"{name} {line}".strip() if name else line, skipped), (line, skipped + bool(name))):
                    more[text] = min(left_out, more.get(text, left_out))
            found = more
        return found

    fits = {r[0]: ways([plain(m) for m in chain_of(r, by_guid)]) for r in rows}
    lines = sorted({line for own in fits.values() for line in random.Random(seed).sample(sorted(own), min(3, len(own)))} - {""}) + ["no such place"]
    expected = set()
    for line in lines:
        own = {k: w[line] for k, w in fits.items() if line in w}
        expected |= {(line, k, n) for k, n in own.items() if n == min(own.values())}
    got = correction.match_lines(spark.createDataFrame([(line,) for line in lines], "line string"), address_rows(spark, rows)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_lines_meet_repeated_ids_blank_names_and_odd_lines(spark):
    rows = [(1, "a", None, 7, "Ash", "st"), (1, "b", "blank", 7, "ash", "st"), (2, "c", None, 7, "Ash", "st"), (2, "d", None, 7, " ASH", "st"), (3, "blank", None, 4, " ", "g"), (4, "e", None, 7, None, "st")]
    rows += [(5, "f", "m", 7, "Elm", "st"), (6, "m", "n", 4, "Hill", "g"), (7, "n", None, 1, "Oak Hill", "obl")]
    lines = spark.createDataFrame([("ash",), ("ash",), (" ash",), ("ash ",), ("",), (None,), ("oak hill elm",)], "line string")
    got = sorted(tuple(r) for r in correction.match_lines(lines, address_rows(spark, rows)).collect())
    # Rows of one id count once if their chains read alike.
    assert got == [(line, k, 0) for line in (" ash", "ash") for k in (1, 1, 2)] + [("oak hill elm", 5, 1)]


def test_lines_are_matched_from_stored_chains_in_one_pass(spark):
    lines = spark.createDataFrame([("ash",)], "line string")
    plan = correction.match_lines(lines, address_rows(spark, made_tree(0)))._jdf.queryExecution().optimizedPlan().toString()
    assert "formalname" not in plan and plan.count("Generate explode") == 1


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_all_names_within_two_errors(spark):
    rng = random.Random(1)
    draw = lambda: "".join(rng.choice("абв😀") for _ in range(rng.randrange(1, 9)))
    names, typed = sorted({draw() for _ in range(150)}), sorted({draw() for _ in range(80)})
    got = correction.names_within(spark.createDataFrame([(t,) for t in typed], "typed string"), spark.createDataFrame([(n, 1) for n in names], "name string, objects long")).collect()
    assert {(r.typed, r.name, r.errors) for r in got} == {(t, n, d) for t in typed for n in names if (d := distance(t, n)) <= 2}
    assert len(got) == len({(r.typed, r.name) for r in got})


def test_replaying_the_log_gives_the_loaded_snapshot(spark, data_dir, tmp_path):
    log = change_jobs.release_change_log(spark, data_dir).collect()
    loaded = {r.aoguid: r.asDict() for r in ingest.daily_delta_load(spark, data_dir, str(tmp_path / "load")).collect()}
    state = {r.aoguid: r.asDict() for r in read_table(spark, data_dir, "addrobj").collect()}
    as_text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    state = {g: {n: as_text(r[n]) for n in changes.COMPARED} for g, r in state.items()}
    created = {(r.aoguid, r.release_id) for r in log if r.action == "inserted"}
    assert created and not {g for g, _ in created} & set(state)
    for r in sorted(log, key=lambda r: r.release_id):
        row = state.setdefault(r.aoguid, dict.fromkeys(changes.COMPARED))
        assert row[r.column_name] == r.old_value != r.new_value
        row[r.column_name] = r.new_value
    assert state == {g: {n: as_text(r[n]) for n in changes.COMPARED} for g, r in loaded.items()}


def test_refreshed_addresses_have_a_status(spark):
    rows = [(1, "r", None, 1, "Old", "obl"), (2, "s", "r", 7, "Ash", "st"), (3, "t", None, 7, "Elm", "st"), (4, "d", "r", 7, "Oak", "st")]
    before = address_rows(spark, rows)
    after = address_rows(spark, [(1, "r", None, 1, "New", "obl"), *rows[1:], (5, "n", "t", 7, "Fir", "st")]).withColumn("livestatus", F.col("aoguid") != "d")
    requests = spark.createDataFrame(list(enumerate(["s", "t", "d", "n", "S", None, "s"])), "request_id long, aoguid string")
    got = {r.request_id: (r.status, r.old_address, r.new_address) for r in changes.refreshed_addresses(requests, before, after).collect()}
    changed = ("changed", "Old obl, Ash st", "New obl, Ash st")  # its region was renamed
    assert got == {
        0: changed, 1: ("unchanged", "Elm st", "Elm st"), 2: ("dead", "Old obl, Oak st", "New obl, Oak st"), 3: ("new", None, "Elm st, Fir st"),
        4: ("unknown", None, None), 5: ("unknown", None, None), 6: changed,
    }


def test_snapshots_are_compared_by_group(spark):
    rows = [(k, f"g{k}", None, 7, "Ash", "st") for k in range(300)]
    one = address_rows(spark, rows)
    assert changes.compare_snapshots(one, one.withColumn("id", F.col("id") + 5)).count() == 0
    other = one.where("id != 7").union(address_rows(spark, [(900, "new", None, 7, "Elm", "st")]))
    other = other.withColumns({"offname": F.when(F.col("id") == 8, ""), "formalname": F.when(F.col("id") == 8, "ash").otherwise(F.col("formalname"))})
    got = {(r.aoguid, r.difference, tuple(r.changed_columns)) for r in changes.compare_snapshots(one, other).collect()}
    assert got == {("g7", "surplus", ()), ("new", "missing", ()), ("g8", "different", ("formalname", "offname"))}
    assert changes.differing_groups(one, other, 100).count() <= 3
    assert changes.compare_snapshots(one.limit(0), one).count() == 300


def test_index_follows_the_registry(spark, tmp_path, monkeypatch):
    path, names = str(tmp_path / "index"), {f"g{k}": n for k, n in enumerate(["Мира", "мир-Труд 5", "", None, "Ёлка", "Труда ул"])}

    def refreshed():
        frame = spark.createDataFrame(list(names.items()), "aoguid string, formalname string")
        count = name_index.refresh_index(frame, path)
        expected = set()
        for guid, name in names.items():
            for word in "".join(c if c.isalnum() else " " for c in (name or "").lower()).split():
                expected |= {(f"  {word} "[k : k + 3], guid) for k in range(len(word) + 1)}
        got = name_index.read_index(spark, path).select("trigram", "aoguid").collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
        found = {r.aoguid for r in name_index.objects_with_words(spark, path, "труд").collect()}
        assert found == {g for g, n in names.items() if "труд" in (n or "").lower().replace("-", " ").split()}
        return count

    assert refreshed() == 6 and refreshed() == 0
    names.update(g0="Труд", g9="Новая")
    assert refreshed() == 2
    del names["g1"]
    names["g5"] = "ТРУДА УЛ"
    assert refreshed() == 1
    monkeypatch.setattr(name_index, "MOST_SEGMENTS", 1)
    assert refreshed() == len(names) and refreshed() == 0
