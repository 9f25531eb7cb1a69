"""The version history against plain Python that takes one record, day or pair at a time. All rows are made up."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from gazetteer.operators import timeline, versions
from gazetteer.plans import history, ingest
from gazetteer.schema import ADDRESS_NAMES, ATTRIBUTE_NAMES, address_schema
from gazetteer.sources import releases as R
from gazetteer.sources.tables import read_table

DAY = datetime.date(2020, 1, 1)
day = lambda n: DAY + datetime.timedelta(days=n)


def applied_one_by_one(stored, records):
    """The history after each record in turn; new rows have no id."""
    rows = {r["aoid"]: dict(r) for r in stored}
    for record in records:
        row = rows.setdefault(record["aoid"], dict.fromkeys(ADDRESS_NAMES))
        row.update({n: record[n] for n in ATTRIBUTE_NAMES if record[n] is not None})
        if record["actstatus"] == 1:
            for other in rows.values():
                if other is not row and other["aoguid"] == record["aoguid"] and other["actstatus"] == 1:
                    other.update(actstatus=0, nextid=record["aoid"], enddate=record["startdate"])
    return rows


def check_history(stored, records, result):
    expected, got = applied_one_by_one(stored, records), {r["aoid"]: r.asDict() for r in result}
    assert len(got) == len(result) == len(expected)
    top = max([r["id"] for r in stored], default=0)
    for aoid, row in expected.items():
        new = row.pop("id") is None
        assert {n: got[aoid][n] for n in row} == row
        assert (got[aoid]["id"] > top) == new
    assert len({r["id"] for r in result}) == len(result)


def test_history_load_equals_one_record_at_a_time(spark, data_dir, tmp_path):
    stored = read_table(spark, data_dir, "addrobj_hist").select(*ADDRESS_NAMES)
    records = ingest.complete_versions(ingest.pending_objects(spark, data_dir)).orderBy("seq").collect()
    out = str(tmp_path / "history")
    result = history.version_history_load(spark, data_dir, out)
    check_history([r.asDict() for r in stored.collect()], [r.asDict() for r in records], result.collect())
    # All releases are recorded, so another run changes nothing.
    assert sorted(history.version_history_load(spark, data_dir, out).collect()) == sorted(result.collect())


@pytest.mark.parametrize("seed", range(3))
def test_versions_that_move_and_come_back(spark, seed):
    rng = random.Random(seed)

    def version(aoid):
        row = dict.fromkeys(ADDRESS_NAMES)
        row.update(aoid=aoid, aoguid=rng.choice("gh"), actstatus=rng.randrange(2), startdate=day(rng.randrange(90)), enddate=day(99), formalname=rng.choice([None, "a", ""]))
        return row

    stored = [dict(version(f"s{k}"), id=k + 1) for k in range(6)]
    records = [dict(version(rng.choice(["s0", "s1", "s2", "n1", "n2", "n3"])), nextid=rng.choice([None, "x"])) for _ in range(14)]
    frame = lambda rows, schema, *more: spark.createDataFrame([(*more_of(r, k), *[r[n] for n in names]) for k, r in enumerate(rows)], schema)
    names, more_of = ADDRESS_NAMES, lambda r, k: ()
    old = frame(stored, address_schema())
    names, more_of = ATTRIBUTE_NAMES, lambda r, k: (k,)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in address_schema() if f.name != "id")
    check_history(stored, records, versions.apply_versions(old, frame(records, f"seq int, {kinds}")).collect())


def test_latest_records_follow_long_chains_and_loops(spark):
    links = {f"c{k}": f"c{k + 1}" for k in range(1000)} | {"c1000": None, "a": "b", "b": "a", "into": "a", "self": "self", "x": "gone", "y": "x", "empty": "", "side": "c990"}
    rows = {r.aoid: (r.latest_aoid, r.steps, r.ending) for r in versions.latest_records(spark.createDataFrame(list(links.items()), "aoid string, nextid string")).collect()}
    assert all(rows[f"c{k}"] == ("c1000", 1000 - k, "complete") for k in range(1001)) and rows["side"] == ("c1000", 11, "complete")
    assert {rows[k] for k in ("a", "b", "into", "self")} == {(None, None, "loop")}
    assert (rows["x"], rows["y"], rows["empty"]) == (("x", 0, "broken"), ("x", 1, "broken"), ("empty", 0, "broken")) and len(rows) == len(links)


HISTORY = "id long, aoid string, aoguid string, parentguid string, formalname string, shortname string, previd string, nextid string, actstatus short, startdate date, enddate date"


def made_history(seed, objects="abcdef", days=24, n=40):
    rng, rows = random.Random(seed), []
    for k in range(n):
        start = rng.randrange(days)
        rows.append((
            k, f"v{k:02}", rng.choice(objects), rng.choice([None, "gone", *objects]), rng.choice(["Ash", "Elm", "Oak", None]), "st",
            rng.choice([None, f"v{rng.randrange(n):02}"]), rng.choice([None, "", f"v{rng.randrange(n):02}"]), rng.randrange(2), day(start), day(start + rng.randrange(9)),
        ))
    # Some links that both sides agree on.
    for k in range(0, n - 1, 4):
        a, b = list(rows[k]), list(rows[k + 1])
        b[2], a[7], b[6] = a[2], b[1], a[1]
        rows[k], rows[k + 1] = tuple(a), tuple(b)
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_audit_equals_a_look_at_every_pair(spark, seed):
    rows, expected = made_history(seed), set()
    for r in rows:
        id_, aoid, guid, *_, prev, nxt, act, start, end = r
        own = [o for o in rows if o[2] == guid]
        others = [o for o in own if o[0] != id_]
        checks = {
            "no_actual": not any(o[8] == 1 for o in own),
            "several_actual": act == 1 and any(o[8] == 1 for o in others),
            "empty_period": start >= end,
            "overlap": any(max(start, o[9]) < min(end, o[10]) for o in others),
            "gap": end < max(o[10] for o in own) and not any(o[9] <= end < o[10] for o in own),
            "bad_next": nxt is not None and not any(o[1] == nxt and o[6] == aoid for o in own),
            "bad_previous": prev is not None and not any(o[1] == prev and o[7] == aoid for o in own),
        }
        expected |= {(id_, name, aoid, guid) for name, is_so in checks.items() if is_so}
    found = versions.audit_versions(spark.createDataFrame(rows, HISTORY)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("seed", range(3))
def test_address_texts_equal_those_of_every_day(spark, seed):
    rows, expected = made_history(seed), set()
    for guid in {r[2] for r in rows}:
        line = []
        for n in range(-1, 40):
            valid = {}
            for r in sorted(rows, key=lambda r: (r[9], [-ord(c) for c in r[1]])):
                if r[9] <= day(n) < r[10]:
                    valid[r[2]] = r
            at, visited, pieces = guid, set(), []
            while at in valid and at not in visited:
                visited.add(at)
                if valid[at][4] is not None:
                    pieces.insert(0, f"{valid[at][4]} st")
                at = valid[at][3]
            line.append(", ".join(pieces) if visited else None)
        since = None
        for n in range(1, len(line)):
            if line[n] != line[n - 1]:
                if line[n - 1] is not None:
                    expected.add((guid, since, day(n - 1), line[n - 1]))
                since = day(n - 1)
    found = timeline.address_text_history(spark.createDataFrame(rows, HISTORY)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    none = spark.createDataFrame(rows, HISTORY).where(F.lit(False))
    assert timeline.address_text_history(none).count() == 0 == versions.latest_records(none).count()
