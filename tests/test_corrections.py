"""Traffic totals over made-up counts and revisions that land in random order."""

import csv
import os
import random

from strata.plans import corrections
from strata.schemas import TRAFFIC_FEED_COLUMNS
from strata.session import new_run_dir

COLUMNS = ["revision_no", *TRAFFIC_FEED_COLUMNS]


def land(folder: str, name: str, columns: list[str], rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
        w = csv.DictWriter(f, columns)
        w.writeheader()
        w.writerows(rows)


def expected(rows: list[dict]) -> set[tuple]:
    """The totals of all rows at once, one record after the other."""
    totals = {}
    for record in {x["Record_ID"] for x in rows}:
        mine = [x for x in rows if x["Record_ID"] == record]
        last = max((x["revision_no"] for x in mine if "revision_no" in x), default=None)
        for x in {tuple(sorted(x.items())) for x in mine if x.get("revision_no") == last}:
            x = dict(x)
            group = totals.setdefault((x.get("Region_id", 0), x["Year"]), [0, 0, 0])
            for k, n in enumerate((1, x["Cars_and_taxis"] + x["EV_Car"], x["EV_Car"])):
                group[k] += n
    return {(*k, *v) for k, v in totals.items()}


def made_up(rng: random.Random, revised: bool) -> dict:
    row = {"Record_ID": rng.randrange(12), "Year": rng.choice([2020, 2021])}
    if revised:  # rows of the same revision are copies
        row["revision_no"] = rng.randrange(1, 5)
        rng = random.Random(row["Record_ID"] * 10 + row["revision_no"])
        row["Year"] = rng.choice([2020, 2021, 2022])
    if rng.random() < 0.8:
        row["Region_id"] = rng.randrange(1, 3)
    return row | {"Cars_and_taxis": rng.randrange(3) + 2_000_000_000, "EV_Car": rng.randrange(2)}


def test_totals_follow_every_arrival(spark):
    rng, root = random.Random(3), new_run_dir(spark, "corrections").removeprefix("file:")
    table, rows = f"totals_{root.rsplit('-', 1)[1]}", []
    keep = lambda: corrections.keep_totals(spark, f"{root}/counts", f"{root}/revisions", table, f"{root}/state", f"{root}/checkpoint")
    for arrival in range(4):
        counts, revisions = ([made_up(rng, revised) for _ in range(8)] for revised in (False, True))
        if arrival == 0:
            revisions = []
        land(f"{root}/counts", f"{arrival}.csv", TRAFFIC_FEED_COLUMNS, counts)
        land(f"{root}/revisions", f"{arrival}.csv", COLUMNS, revisions)
        rows += counts + revisions
        keep()
        assert {tuple(x) for x in spark.table(table).collect()} == expected(rows)
    keep()
    assert {tuple(x) for x in spark.table(table).collect()} == expected(rows)


def test_a_repeated_micro_batch_counts_once(spark, monkeypatch):
    root = new_run_dir(spark, "repeated").removeprefix("file:")
    table = f"totals_{root.rsplit('-', 1)[1]}"
    rows = [{"Record_ID": k, "Year": 2020, "Region_id": 1, "Cars_and_taxis": 5, "EV_Car": 1} for k in (1, 1, 2)]
    land(f"{root}/counts", "0.csv", TRAFFIC_FEED_COLUMNS, rows)
    land(f"{root}/revisions", "0.csv", COLUMNS, [])
    process = corrections.stream_batches

    def twice(feed, apply, checkpoint):
        process(feed, lambda batch, number: (apply(batch, number), apply(batch, number)), checkpoint)

    monkeypatch.setattr(corrections, "stream_batches", twice)
    corrections.keep_totals(spark, f"{root}/counts", f"{root}/revisions", table, f"{root}/state", f"{root}/checkpoint")
    assert [tuple(x) for x in spark.table(table).collect()] == [(1, 2020, 2, 12, 2)]
