"""The rules for release records, with every expected row written by hand. All records are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from gazetteer.operators import delta, lookup
from gazetteer.operators import quality as Q
from gazetteer.plans import ingest, quality
from gazetteer.schema import ADDRESS_NAMES
from gazetteer.sources import releases as R

FULL = {
    "REGIONCODE": "77", "AUTOCODE": "0", "AREACODE": "000", "CITYCODE": "000", "CTARCODE": "000", "PLACECODE": "000", "EXTRCODE": "0000", "SEXTCODE": "000",
    "UPDATEDATE": "2026-06-01", "SHORTNAME": "st", "AOLEVEL": "7", "ACTSTATUS": "1", "CENTSTATUS": "0", "OPERSTATUS": "1", "CURRSTATUS": "0",
    "STARTDATE": "2020-01-01", "ENDDATE": "2079-06-06", "LIVESTATUS": "1",
}
guid = lambda c: c * 36


def element(**values):
    return "<Object " + " ".join(f'{k.upper()}="{v}"' for k, v in values.items()) + " />"


def objects(spark, *elements, file="AS_ADDROBJ_1.XML", release=1):
    day = datetime.datetime(2026, 6, 1)
    rows = [(release, file, k, day, e) for k, e in enumerate(elements, 1)]
    return R.release_objects(spark.createDataFrame(rows, "release_id int, file_name string, rec_no long, landed_at timestamp, object_xml string"))


@pytest.fixture(scope="module")
def snapshot(spark):
    names = {"a": "Ash", "b": "Elm", "c": "Oak"}
    first = objects(spark, *[element(aoguid=guid(g), aoid=guid(g), formalname=n, postalcode="100000", **FULL) for g, n in names.items()]).checkpoint()
    return delta.apply_records(spark.createDataFrame([], ingest.address_schema()), first).drop("action").checkpoint()


def test_records_are_applied_by_the_rules(spark, snapshot):
    assert sorted((r.id, r.aoguid[0], r.formalname) for r in snapshot.collect()) == [(1, "a", "Ash"), (2, "b", "Elm"), (3, "c", "Oak")]
    records = objects(
        spark,
        element(aoguid=guid("a"), actstatus="1", postalcode=""),  # empty overwrites
        element(aoguid=guid("a"), actstatus="1", formalname="Birch"),  # the postal code is absent and stays
        element(aoguid=guid("b"), actstatus="1", formalname="Elm"),
        element(aoguid=guid("e"), actstatus="1", offname="too early"),  # dropped: not complete yet
        element(aoguid=guid("E"), aoid=guid("F"), formalname="Fir", **FULL),
        element(aoguid=guid("e"), actstatus="1", postalcode="200000"),
        element(aoguid=guid("d"), aoid=guid("d"), formalname="Yew", **FULL),
        element(aoguid=guid("f"), actstatus="1", formalname="never complete"),
        element(aoguid=guid("c"), actstatus="0", formalname="old"),
        element(aoguid="short", actstatus="1", formalname="bad"),
        element(aoguid=guid("c"), actstatus="1", aolevel="x"),
    ).checkpoint()
    got = sorted((r.id, r.aoguid[0], r.formalname, r.offname, r.postalcode, r.action) for r in delta.apply_records(snapshot, records).collect())
    assert got == [
        (1, "a", "Birch", None, "", "updated"), (2, "b", "Elm", None, "100000", "unchanged"), (3, "c", "Oak", None, "100000", "kept"),
        (4, "d", "Yew", None, None, "inserted"), (5, "e", "Fir", None, "200000", "inserted"),
    ]
    outcomes = {r.outcome: r.records for r in ingest.count_outcomes(records, snapshot.select(F.col("aoguid").alias("_key"))).collect()}
    assert outcomes == {"existing": 3, "new": 5, "not_actual": 1, "bad_guid": 1, "invalid": 1}


def test_bad_values_are_named(spark):
    rows = objects(spark, element(aoguid=guid("a"), aolevel="x", regioncode="777", livestatus="yes", startdate="01.02.2020", actstatus=" 1", **{"plancode": "q"}))
    known = rows.select(Q.quarantine_reasons(F.lit(True)).alias("r"), Q.outcome().alias("o")).first()
    assert (known.r, known.o) == (["width:regioncode", "type:aolevel", "type:startdate", "type:livestatus"], "invalid")
    typed = Q.conform(rows, ["rec_no"]).first()
    assert (typed.aolevel, typed.regioncode, typed.actstatus, typed.livestatus, typed.startdate) == (None, "777", 1, None, None)
    assert [r.file_name for r in objects(spark, element(aoguid="a"), file="AS_HOUSE_1.XML").collect()] == []


def test_written_names_lose_only_outer_spaces(spark, snapshot, tmp_path):
    names = F.when(F.col("id") == 1, "  a \n").when(F.col("id") == 2, " b  c ").otherwise("\td")
    snapshot.withColumn("formalname", names).select(*ADDRESS_NAMES).write.parquet(str(tmp_path / "addrobj.parquet"))
    assert {r.id: (r.formalname, r.offname) for r in quality.column_expressions(spark, str(tmp_path)).collect()} == {1: ("a \n", "a \n"), 2: ("b  c", "b  c"), 3: ("\td", "\td")}


def test_ledger_is_summed_up_by_release(spark):
    day = datetime.date
    rows = [(1, "one", day(2026, 6, 1), day(2026, 6, 2)), (3, "three", day(2026, 6, 3), day(2026, 6, 4)), (1, "again", day(2026, 6, 1), day(2026, 6, 9))]
    ledger = spark.createDataFrame(rows, "release_id int, description string, release_date date, applied_date date")
    assert tuple(ingest.summarise_ledger(ledger).first()) == (3, [1, 3], ["one", "three"], day(2026, 6, 1), day(2026, 6, 3), day(2026, 6, 9))
    repeated = Q.duplicate_keys(ledger, "ledger", "release_id").collect()
    assert [tuple(r) for r in repeated] == [("ledger", "release_id", "1", 2)]


def test_the_region_reaches_the_scan(spark, snapshot, tmp_path):
    snapshot.withColumn("regioncode", F.when(F.col("id") == 1, "7").when(F.col("id") == 2, "07").otherwise("77")).write.parquet(str(tmp_path / "h"))
    scoped = lookup.live_scope(spark.read.parquet(str(tmp_path / "h")), 7)
    assert sorted(r.id for r in scoped.collect()) == [1, 2]
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = lookup.live_scope(spark.read.parquet(str(tmp_path / "h")), 7)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "In(regioncode" in plan.split("PushedFilters")[1]


def test_landed_files_are_scanned_once(spark):
    early, late = datetime.datetime(2026, 6, 1), datetime.datetime(2026, 6, 2)
    rows = [
        (1, "AS_ADDROBJ_1.XML", 1, early, '<Object AOGUID="a" FORMALNAME="" />'), (1, "AS_ADDROBJ_1.XML", 1, early, '<Object AOGUID="a" FORMALNAME="" />'),
        (1, "AS_ADDROBJ_1.XML", 2, early, '<Object AOGUID="b" FORMALNAME=" x &amp; y " OTHER="1" />'), (1, "AS_ADDROBJ_1.XML", 1, late, '<Object AOGUID="a" />'),
        (1, "AS_HOUSE_1.XML", 1, early, '<House HOUSEGUID="h" />'), (1, "AS_ADDROBJ_1.XML.part", 1, early, '<Object AOGUID="c" />'), (1, "as_addrobj_2.xml", 1, early, '<Object AOGUID="d" />'),
    ]
    landed = spark.createDataFrame(rows, "release_id int, file_name string, rec_no long, landed_at timestamp, object_xml string")
    scanned = R.parse_objects(R.distinct_elements(landed), ["landed_at"])
    assert sorted((r.aoguid, r.formalname or "-", r.formalname is None) for r in scanned.collect()) == [
        ("a", "-", False), ("a", "-", True), ("b", " x & y ", False), ("c", "-", True), ("d", "-", True),
    ]
    assert sorted((r.aoguid, r.formalname) for r in R.parse_objects(R.address_files(landed), ["rec_no"]).collect()) == [("a", ""), ("b", " x & y ")]
    ledger = spark.createDataFrame([(1,), (1,)], "release_id long")
    more = landed.unionByName(landed.limit(1).withColumn("release_id", F.lit(2)))
    assert [r.release_id for r in ingest.gate(more, ledger).collect()] == [2]


def test_manifests_give_version_date_and_address(spark):
    def manifest(version, text, url):
        return f"<E><R><VersionId>{version}</VersionId><TextVersion>{text}</TextVersion>{url}</R></E>"

    address = "<DeltaXmlUrl>https://files.invalid/d.rar</DeltaXmlUrl>"
    docs = [manifest(5, "Release of 3.07.2026", address), manifest(6, "no date", "<DeltaXmlUrl/>"), manifest("x", "31.02.2026", address), "<E><R>"]
    rows = spark.createDataFrame([(datetime.datetime(2026, 7, k), d) for k, d in enumerate(docs, 1)], "fetched_at timestamp, manifest_xml string")
    got = [tuple(r)[1:] for r in R.parse_manifests(rows).orderBy("fetched_at").collect()]
    url = "https://files.invalid/d.rar"
    assert got == [
        (5, "Release of 3.07.2026", datetime.date(2026, 7, 3), url, None), (6, "no date", None, None, "missing url"),
        (None, "31.02.2026", None, url, None), (None, None, None, None, "missing url"),
    ]


def test_guids_and_status_of_raw_records(spark):
    cases = [  # record, object and parent GUID, status, GUIDs right, actual
        (guid("a"), guid("b"), None, "1", True, True), (guid("a"), "b" * 35, None, "1", False, True), (None, None, None, "0", True, False),
        (guid("a"), guid("b"), "", "", False, False), (None, guid("b"), guid("c"), None, True, False), (None, None, None, " 0", True, True),
    ]
    df = spark.createDataFrame(cases, "aoid string, aoguid string, parentguid string, actstatus string, right boolean, actual boolean")
    assert df.where((Q.guid_ok() != F.col("right")) | (Q.is_actual(F.col("actstatus")) != F.col("actual"))).collect() == []
