"""Daily loads, the release stream and the version history, on small real tables and hand-made records."""

import datetime

import pytest
from pyspark.sql import functions as F

from gazetteer.plans import ingest
from gazetteer.schema import ADDRESS_NAMES
from gazetteer.sources import releases as R
from gazetteer.sources import storage
from gazetteer.sources.tables import read_table
from gazetteer.streaming.releases import landing_order, stream_releases

VALUES = [n for n in ADDRESS_NAMES if n != "id"]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    initial = read_table(spark, data_dir, "addrobj").select(*ADDRESS_NAMES)
    records = read_table(spark, data_dir, "release_records").where("release_id between 41 and 60")
    return records, read_table(spark, data_dir, "release_manifests"), initial


def content(df):
    return sorted(df.select(*VALUES).collect(), key=lambda r: r.aoguid)


def ledger_ids(spark, out):
    return sorted(r.release_id for r in storage.read_ledger(spark, f"{out}/ledger").collect())


def test_two_days_equal_one_load(spark, tables, tmp_path):
    records, manifests, initial = tables
    days, once = str(tmp_path / "days"), str(tmp_path / "once")
    first = ingest.run_daily_load(spark, records.where("release_id <= 50"), manifests, initial, days)
    second = ingest.run_daily_load(spark, records, manifests, initial, days)
    combined = ingest.run_daily_load(spark, records, manifests, initial, once)
    assert first.count() < second.count()
    assert content(second) == content(combined)
    assert second.select("id").distinct().count() == second.count()
    kept = first.select("aoguid", "id").join(second.select("aoguid", "id"), ["aoguid", "id"])
    assert kept.count() == first.count()
    # Nothing is pending any more, so a repeat gives the last snapshot and adds no ledger row.
    ids = ledger_ids(spark, days)
    assert content(ingest.run_daily_load(spark, records, manifests, initial, days)) == content(second)
    assert ledger_ids(spark, days) == ids == sorted(set(ids))
    described = storage.read_ledger(spark, f"{days}/ledger").where("description is not null and release_date is not null")
    assert described.count() > 0


def test_stop_before_the_ledger_then_more_records(spark, tables, tmp_path, monkeypatch):
    records, manifests, initial = tables
    out, once = str(tmp_path / "stopped"), str(tmp_path / "once")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(storage, "append_ledger", stop)
        with pytest.raises(InterruptedError):
            ingest.run_daily_load(spark, records.where("rec_no % 2 = 0"), manifests, initial, out)
    again = ingest.run_daily_load(spark, records, manifests, initial, out)
    assert content(again) == content(ingest.run_daily_load(spark, records, manifests, initial, once))


def test_stream_applies_each_release_once(spark, tables, tmp_path):
    records, manifests, initial = tables
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    order = landing_order(records, storage.read_ledger(spark, f"{out}/ledger"))
    on_time = records.join(order.where("not late"), "release_id", "left_semi")
    records.where("release_id <= 50").write.parquet(landed)
    stream = lambda: spark.readStream.schema(records.schema).parquet(landed)
    stream_releases(stream(), manifests, initial, out)
    first = ledger_ids(spark, out)
    # The first files are delivered again, with the later ones.
    records.write.mode("append").parquet(landed)
    stream_releases(stream(), manifests, initial, out)
    ids = ledger_ids(spark, out)
    assert first and ids[: len(first)] == first and len(ids) == len(set(ids)) > len(first)
    result = storage.read_snapshot(spark, ingest.current_snapshot(spark, f"{out}/ledger"))
    assert content(result) == content(ingest.run_daily_load(spark, on_time.where(F.col("release_id").isin(ids)), manifests, initial, str(tmp_path / "once")))


def test_landing_order_reports_late_releases(spark):
    day = lambda n: datetime.datetime(2026, 1, n)
    landed = spark.createDataFrame(
        [(3, "AS_ADDROBJ_3.XML", day(1)), (2, "AS_ADDROBJ_2.XML", day(2)), (4, "AS_ADDROBJ_4.XML", day(2)), (5, "AS_HOUSE_5.XML", day(1)), (1, "AS_ADDROBJ_1.XML", day(3))],
        "release_id int, file_name string, landed_at timestamp",
    )
    ledger = spark.createDataFrame([(1,)], "release_id int")
    assert {r.release_id: r.late for r in landing_order(landed, ledger).collect()} == {2: True, 3: False, 4: False}


def test_elements_are_parsed_once(spark, tables):
    objects = R.release_objects(tables[0]).where("length(aoguid) = 36 and actstatus = '1' and aoid is not null")
    plan = objects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") + plan.count("xmltostructs") + plan.count("XmlToStructs") <= 1


def test_history_grows_by_the_new_rows(spark, tables, data_dir, tmp_path):
    history, path = read_table(spark, data_dir, "addrobj_hist").select(*ADDRESS_NAMES), str(tmp_path / "history")
    history.write.parquet(path)
    stored = spark.read.parquet(path)
    added = ingest.append_history(stored, R.release_objects(tables[0]), path)
    top = history.agg(F.max("id")).first()[0]
    assert sorted(r.id for r in added.collect()) == list(range(top + 1, top + 1 + added.count()))
    assert spark.read.parquet(path).count() == history.count() + added.count()
