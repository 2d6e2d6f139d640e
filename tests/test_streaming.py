"""Streams over small files written here: stream equals batch, restarts read only new
files, state survives restarts, and the layered pipeline reconciles its counts."""

import os
from collections import Counter

import pytest
from strata.plans import pipeline as P
from strata.plans.layers import clean_roads
from strata.schemas import ROAD_FEED_COLUMNS, ROAD_FILE_HEADER, TRAFFIC_FEED_COLUMNS
from strata.session import new_run_dir
from strata.streaming.streams import run_available_now, stream_lines


def write_file(folder: str, name: str, text: str, mtime: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


# Made-up country files: a reordered header, quoted names with commas, odd numbers,
# short and long lines, an empty line and a header-only file.
COUNTRY_FILES = [
    ("c1.csv", "Country,Citizens\nAlba,5\nAlba,5\n\"Bree, Upper\",7\nCato, 7 \n", 1_600_000_000),
    ("c2.csv", "Citizens,Country\n12,Alba\nDov\n", 1_600_000_100),
    ("c3.csv", "Country,Citizens,Continent\nAlba,-3,North\nEsk,99999999999\nFen,1.5e3\nGil,ten,x,y\n", 1_600_000_200),
    ("c4.csv", "Country,Citizens\n", 1_600_000_300),
]
EXPECTED_APPEND = Counter([("Alba", 5), ("Alba", 5), ("Bree, Upper", 7), ("Cato", None), ("12", None),
                           ("Dov", None), ("Alba", -3), ("Esk", None), ("Fen", None), ("Gil", None)])


class Folders:
    def __init__(self, spark, label):
        self.root = new_run_dir(spark, label)
        self.landing = f"{self.root}/landing"
        self.path = f"{self.root}/table"
        self.checkpoint = f"{self.root}/checkpoint"
        self.table = f"t_{os.path.basename(self.root).replace('-', '_')}"


def test_many_files_are_checked_in_few_tasks(spark):
    root, cores = new_run_dir(spark, "many"), spark.sparkContext.defaultParallelism
    for i in range(8 * cores + 40):
        write_file(local(f"{root}/in"), f"{i}.csv", "Country,Citizens\nAlba,5\n", 1_600_000_000 + i)
    query = run_available_now(stream_lines(spark, f"{root}/in"), f"many_{root[-12:]}", f"{root}/out", f"{root}/checkpoint")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages) <= 4 * cores
    written = spark.read.parquet(f"{root}/out")
    assert written.count() == 8 * cores + 40
    assert all(".zstd." in name for name in written.inputFiles())


def _csv(rows, header):
    return header + "\n" + "\n".join(",".join("" if v is None else str(v) for v in r) for r in rows) + "\n"


def environment(spark, label):
    root = new_run_dir(spark, label)
    return P.Environment(f"env_{os.path.basename(root).replace('-', '_')}", root, f"{root}/in/traffic", f"{root}/in/roads")


def test_pipeline_two_arrivals_reconcile(spark):
    e = environment(spark, "pipeline")
    base = [1, 10, " N ", 2023, "2023-05-01", 8, 1, "Region", "Auth", "A1", 1, "J1", "J2", 51.0, -1.0, 0.0,
            1, 2, 3, 4, 5, 6, 7, 8]
    other = list(base)
    other[0], other[15], other[22] = 2, 2.5, None
    traffic = [base, base, other]
    roads = [[1, 1, "TA", 1, "r", 1.0, 0.6, 1e11], [1, 1, "TA", 1, "r", 1.0, 0.6, 1e11], [2, 5, " M", 2, None, None, 1.0, 2.0]]
    write_file(local(e.traffic_landing), "t1.csv", _csv(traffic, ",".join(TRAFFIC_FEED_COLUMNS)), 1_600_000_000)
    write_file(local(e.roads_landing), "r1.csv", _csv(roads, ROAD_FILE_HEADER), 1_600_000_000)
    P.refresh(spark, e)
    write_file(local(e.traffic_landing), "t2.csv", _csv([base], ",".join(TRAFFIC_FEED_COLUMNS)), 1_600_000_100)
    P.refresh(spark, e)
    counts = {r.table_name: r.row_count for r in P.layer_row_counts(spark, e).collect()}
    assert counts == {"raw_traffic": 4, "raw_roads": 3, "silver_traffic": 3, "silver_roads": 2,
                      "gold_traffic": 3, "gold_roads": 2}
    P.refresh(spark, e)
    assert {r.table_name: r.row_count for r in P.layer_row_counts(spark, e).collect()} == counts
    gold = P.read_layer(spark, e, "gold", "gold_traffic").collect()
    assert {r.Direction_of_travel for r in gold} == {" N "}
    assert sorted((r.Record_ID, r.Vehicle_Intensity) for r in gold) == [(1, None), (1, None), (2, 28.0 / 2.5)]
    silver_roads = P.read_layer(spark, e, "silver", "silver_roads")
    batch = clean_roads(spark.createDataFrame(roads, P.read_layer(spark, e, "bronze", "raw_roads").schema))
    assert Counter(tuple(r) for r in silver_roads.collect()) == Counter(tuple(r) for r in batch.collect())
    assert [c for c in silver_roads.columns][:8] == ROAD_FEED_COLUMNS


def test_reset_layers_are_filled_again_from_bronze(spark):
    e = environment(spark, "reset")
    count = [1, 10, "N", 2023, "2023-05-01", 8, 1, "Region", "Auth", "A1", 1, "J1", "J2", 51.0, -1.0, 2.0, 1, 2, 3, 4, 5, 6, 7, 8]
    road = [1, 1, "TA", 1, "r", 1.0, 0.6, 1e11]

    def land(name, record_ids, roads, mtime):
        rows = [[i, *count[1:]] for i in record_ids]
        write_file(local(e.traffic_landing), name, _csv(rows, ",".join(TRAFFIC_FEED_COLUMNS)), mtime)
        write_file(local(e.roads_landing), name, _csv(roads, ROAD_FILE_HEADER), mtime)

    def counts():
        return [r.row_count for r in P.layer_row_counts(spark, e).collect()]

    land("1.csv", [1, 1, 2], [road, road], 1_600_000_000)
    P.refresh(spark, e)
    assert counts() == [3, 2, 2, 1, 2, 1]
    P.reset_layers(spark, e, ["silver"])
    assert counts() == [3, 2, 0, 0, 2, 1]
    with pytest.raises(P.LayerOutdated):
        P.refresh(spark, e)
    assert counts() == [3, 2, 0, 0, 2, 1]
    for _ in range(2):
        emptied = P.reset_layers(spark, e).collect()
        assert [tuple(r) for r in emptied] == [(f"{e.env}_silver", 0), (f"{e.env}_gold", 0)]
        assert counts() == [3, 2, 0, 0, 0, 0]
        P.refine(spark, e)
        assert counts() == [3, 2, 2, 1, 2, 1]
    land("2.csv", [3], [road, [2, *road[1:]]], 1_600_000_100)
    P.refresh(spark, e)
    assert counts() == [4, 4, 3, 2, 3, 2]
    assert sorted(r.Record_ID for r in spark.table(e.table("gold", "gold_traffic")).collect()) == [1, 2, 3]
