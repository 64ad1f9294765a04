"""Parts of the facts and the layer report from hand-made rows."""

import datetime as dt

from tidemark.plans import ledger
from tidemark.plans.validation_reports import latest_layer_status
from tidemark.sources.logs import LAYER_LOG, LOG_SCHEMAS

OLD, NEW = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def test_vendor_voucher_falls_back_to_the_group_and_then_to_unknown(spark):
    lines = spark.createDataFrame([(1, "K-1", "DK01"), (2, "K-2", "DK01"), (3, "F-9", "DK01"), (4, "K-1", "DK02"), (5, "K-4", "DK01")],
                                  "RECID long, Bilagsnummer string, Selskab string")
    vendors = spark.createDataFrame([("K-1", "DK01", OLD, None), ("K-1", "DK01", NEW, None), ("K-2", "DK01", NEW, NEW)],
                                    "voucher string, DataAreaId string, SinkModifiedOn timestamp_ntz, dbt_valid_to timestamp_ntz")
    # made-up groups: K-2 follows K-3 in its group; the only link of K-4 is closed, so its line drops out
    links = spark.createDataFrame([("K-2", "DK01", "g", 2, None), ("K-3", "DK01", "g", 1, None), ("K-4", "DK01", "h", 1, NEW)],
                                  "Voucher string, dataareaid string, vouchergroupid string, recversion int, dbt_valid_to timestamp_ntz")
    found = ledger.vendor_voucher(lines, vendors, links)
    assert sorted(map(tuple, found.select("RECID", "KreditorBilagsnummer", "KreditorSelskab").collect())) == [
        (1, "K-1", "DK01"), (2, "K-3", "DK01"), (3, "-1", None), (4, "-1", None)]


def test_newest_layer_counts_with_their_marks(spark):
    at = [dt.datetime(2026, 12, day, tzinfo=dt.timezone.utc) for day in (30, 31)]
    layers = spark.createDataFrame([("1", "r1", "t", 5, 5, 5, True, True, at[0]), ("2", "r2", "t", 6, 5, 5, False, True, at[1]),
                                    ("3", "r1", "s", 2, None, 2, False, None, at[0])], LOG_SCHEMAS[LAYER_LOG])
    assert [tuple(row)[:7] for row in latest_layer_status(layers).collect()] == [
        ("s", "r1", 2, None, 2, "Mismatch", "Mismatch"), ("t", "r2", 6, 5, 5, "Mismatch", "Match")]
