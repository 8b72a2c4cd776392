"""Readers and writers: delivery folders with mixed types, CSV inputs, result sinks."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from zoneflow.plans.linkage import clean_indicators
from zoneflow.sources.csv import read_indicator_csv, read_result_csv, read_zone_csv
from zoneflow.sources.deliveries import list_trip_files, read_deliveries, run_ingest_files
from zoneflow.sources.sinks import write_csv_by_year, write_parquet, write_single_csv
from zoneflow.sources.tables import read_trip_store


def _write(path, ids_type, pu_name="PULocationID", pu=(1, 2), do=(3, None), pickup="pickup_datetime"):
    table = pa.table({
        pu_name: pa.array(pu, type=ids_type),
        "DOLocationID": pa.array(do, type=ids_type),
        pickup: pa.array([dt.datetime(2019, 3, 1, 7), dt.datetime(2019, 2, 27, 23)], type=pa.timestamp("us")),
    })
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def _deliveries(folder):
    _write(f"{folder}/2019/fhvhv_tripdata_2019-03.parquet", pa.int64())
    _write(f"{folder}/2019/green_tripdata_2019-03.parquet", pa.int32(), pickup="lpep_pickup_datetime")
    _write(f"{folder}/2019/fhv_tripdata_2019-03.parquet", pa.float64(), pu_name="PUlocationID",
           pu=(132.9, float("nan")), do=(3.0, None))
    _write(f"{folder}/2019/yellow_tripdata_2019-03.parquet", pa.int64(), pickup="tpep_pickup_datetime")
    _write(f"{folder}/2019/yellow_tripdata_2019-04.parquet", pa.float64(), pickup="tpep_pickup_datetime")
    # Made-up damaged inputs for the test: a text file named like a delivery,
    # a file without zone ids and a badly named file.
    with open(f"{folder}/2019/green_tripdata_2019-04.parquet", "w") as fh:
        fh.write("not parquet")
    pq.write_table(pa.table({"x": [1]}), f"{folder}/2019/fhvhv_tripdata_2019-04.parquet")
    _write(f"{folder}/2019/yellow_tripdata_2019-4.parquet", pa.int64(), pickup="tpep_pickup_datetime")


def test_delivery_folder_with_mixed_types(spark, tmp_out):
    folder = f"{tmp_out}/raw"
    _deliveries(folder)
    listing = {os.path.basename(r.path): r for r in list_trip_files(spark, folder).collect()}
    assert listing["fhv_tripdata_2019-03.parquet"].service == "fhv"
    assert listing["fhvhv_tripdata_2019-03.parquet"].service == "fhvhv"
    assert listing["yellow_tripdata_2019-4.parquet"].service is None
    trips, rejected = read_deliveries(spark, folder)
    reasons = {os.path.basename(r.path): r.reason for r in rejected.collect()}
    assert set(reasons) == {"green_tripdata_2019-04.parquet", "fhvhv_tripdata_2019-04.parquet",
                            "yellow_tripdata_2019-4.parquet"}
    rows = {(r.service, r.month, r.pu_id, r.do_id) for r in trips.collect()}
    assert ("fhv", 3, 132, 3) in rows and ("fhv", 3, None, None) in rows
    assert ("green", 3, 1, 3) in rows and ("yellow", 4, 2, None) in rows
    assert trips.count() == 10
    store = f"{tmp_out}/store"
    again = run_ingest_files(spark, folder, store)
    assert again.count() == 3
    assert read_trip_store(spark, store).count() == 10
    run_ingest_files(spark, folder, store)
    assert read_trip_store(spark, store).count() == 10


def test_month_in_two_folders_and_damaged_pages(spark, tmp_out):
    folder, store = f"{tmp_out}/in", f"{tmp_out}/store"
    for place, ids in (("a", pa.int64()), ("b", pa.int64()), ("c", pa.float64())):
        _write(f"{folder}/{place}/fhvhv_tripdata_2019-03.parquet", ids)
    _write(f"{folder}/a/fhvhv_tripdata_2019-04.parquet", pa.int64())
    damaged = f"{folder}/a/fhvhv_tripdata_2019-05.parquet"
    _write(damaged, pa.int64())
    with open(damaged, "r+b") as fh:  # made-up damage: the first data page is overwritten, the footer stays
        fh.seek(4)
        fh.write(b"\xff" * 60)
    rejected = {r.path.split("/in/")[1]: r.reason for r in run_ingest_files(spark, folder, store).collect()}
    assert sorted(rejected) == ["a/fhvhv_tripdata_2019-05.parquet", "b/fhvhv_tripdata_2019-03.parquet",
                                "c/fhvhv_tripdata_2019-03.parquet"]
    assert rejected["b/fhvhv_tripdata_2019-03.parquet"].startswith("same month as ")
    assert read_trip_store(spark, store).groupBy("month").count().orderBy("month").collect() == [(3, 2), (4, 2)]
    with open(f"{tmp_out}/file", "w") as fh:
        fh.write("no folder")
    with pytest.raises(Exception):
        run_ingest_files(spark, folder, f"{tmp_out}/file/store")


def test_indicator_csv_with_decimal_commas(spark, tmp_out):
    path = f"{tmp_out}/life.csv"
    # Made-up statistics file in the delivered layout: semicolons, CRLF, an empty row.
    with open(path, "w", newline="") as fh:
        fh.write("Location;TimeFrame;DataFormat;Data;Fips\r\nA;2014;Years;82,9;401\r\n"
                 "A;2015;Years;84;401\r\n;;;;\r\n")
    rows = clean_indicators(read_indicator_csv(spark, path, "Life Expectancy")).orderBy("time_frame").collect()
    assert [(r.location, r.time_frame, r.data, r.fips) for r in rows] == [("a", 2014, 82.9, 401), ("a", 2015, 84.0, 401)]


def test_zone_csv_and_result_sinks(spark, tmp_out):
    path = f"{tmp_out}/zones.csv"
    with open(path, "w", newline="") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\r\n1,"B","Z, one","Airports"\r\n2,"B","Two",\r\n')
    zones = read_zone_csv(spark, path).collect()
    assert zones[0].Zone == "Z, one" and zones[1].service_zone is None
    df = spark.createDataFrame([(2020, 3, 5), (2020, 1, 7), (2021, 2, 1)], "year int, location_id long, n long")
    write_single_csv(df, f"{tmp_out}/single", header=True)
    parts = glob.glob(f"{tmp_out}/single/part-*")
    assert len(parts) == 1 and open(parts[0]).readline().strip() == "year,location_id,n"
    write_csv_by_year(df, f"{tmp_out}/by_year", ["location_id"])
    first = glob.glob(f"{tmp_out}/by_year/year=2020/part-*")
    assert len(first) == 1
    assert [line.split(",")[0] for line in open(first[0]).read().split()[1:]] == ["1", "3"]
    back = read_result_csv(spark, f"{tmp_out}/by_year", years=(2021, 2021))
    assert back.count() == 1
    write_parquet(df, f"{tmp_out}/pq")
    write_parquet(df.where(F.col("year") == 2021), f"{tmp_out}/pq")
    assert spark.read.parquet(f"{tmp_out}/pq").count() == 1


def test_empty_relation_has_the_schema(spark):
    from zoneflow.sources.csv import empty_relation

    df = empty_relation(spark, "location_id long, trips long")
    assert df.count() == 0 and df.columns == ["location_id", "trips"]


def test_yearly_csv_drops_years_of_an_earlier_run(spark, tmp_out):
    from zoneflow.sources.sinks import write_csv_by_year

    rows = spark.createDataFrame([(2020, 1), (2021, 2)], "year int, location_id int")
    write_csv_by_year(rows, f"{tmp_out}/years", ["location_id"])
    write_csv_by_year(rows.where("year = 2021"), f"{tmp_out}/years", ["location_id"])
    assert [r.year for r in spark.read.option("header", True).csv(f"{tmp_out}/years").collect()] == [2021]


def test_whole_store_drops_months_that_are_gone(spark, tmp_out):
    from zoneflow.sources.sinks import write_trip_store

    rows = spark.createDataFrame([(2020, "fhv", 1, 5), (2020, "fhv", 2, 6)], "year int, service string, month int, n int")
    write_trip_store(rows, f"{tmp_out}/store")
    write_trip_store(rows.where("month = 2"), f"{tmp_out}/store")
    assert spark.read.parquet(f"{tmp_out}/store").count() == 2
    write_trip_store(rows.where("month = 2"), f"{tmp_out}/store", whole=True)
    assert spark.read.parquet(f"{tmp_out}/store").count() == 1


def test_results_linked_to_statistics_from_files(spark, tmp_out):
    import os

    from zoneflow.plans.linked_files import link_files

    def write(path, text):
        os.makedirs(os.path.dirname(f"{tmp_out}/{path}"), exist_ok=True)
        with open(f"{tmp_out}/{path}", "w") as file:
            file.write(text)

    header = "location_id,borough,zone,fhv_trips,fhvhv_trips,green_trips,yellow_trips\n"
    write("zones.csv", '"LocationID","Borough","Zone","service_zone"\n"1","A","East Side","x"\n"2","A","Far ""Out""","x"\n"3","A","","x"\n')
    write("stats/Total Population.csv", 'Location,TimeFrame,DataFormat,Data,Fips\n East side ,2020,Number,"10,5",1\n"Nowhere, else",2020,Number,3,2\n')
    write("stats/Life Expectancy.csv", "Location;TimeFrame;DataFormat;Data;Fips\nEast Side;2020;Number;81,5;1\nEAST SIDE;2022;Number;;1\n")
    write("stats/notes.txt", "not a statistic")
    write("results/year=2020/part.csv", header + "1,A,East Side,1,2,3,4\n3,A,,1,1,1,1\n")
    write("results/year=2022/part.csv", header + "1,A,East Side,5,6,7,8\n")
    rows = link_files(spark, f"{tmp_out}/zones.csv", f"{tmp_out}/stats", f"{tmp_out}/results", f"{tmp_out}/linked").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (2020, 1, "east side", "east side", 100, "Life Expectancy", 81.5, 1, 2, 3, 4),
        (2020, 1, "east side", "east side", 100, "Total Population", 10.5, 1, 2, 3, 4),
        (2022, 1, "east side", "east side", 100, "Life Expectancy", None, 5, 6, 7, 8)]
    assert len([name for name in os.listdir(f"{tmp_out}/linked") if name.endswith(".csv")]) == 1
