"""The command line runs a job and saves it in the job's format."""

from __future__ import annotations

import glob

import pytest

from zoneflow.cli import JOBS, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.split()) == len(JOBS)


def test_run_saves_results(spark, tiny, tmp_out):
    assert main(["run", "zone_activity", "--tables", tiny, "--out", f"{tmp_out}/za"]) == 0
    assert spark.read.parquet(f"{tmp_out}/za").count() > 0
    assert main(["run", "flows_to_airports", "--tables", tiny, "--out", f"{tmp_out}/fa"]) == 0
    assert len(glob.glob(f"{tmp_out}/fa/part-*.csv")) == 1
    assert main(["run", "pickup_service_matrix", "--tables", tiny, "--out", f"{tmp_out}/pm"]) == 0
    assert glob.glob(f"{tmp_out}/pm/year=*/part-*.csv")


def test_ingest_command(spark, tiny, tmp_out, capsys):
    assert main(["ingest", "--tables", tiny, "--store", f"{tmp_out}/store"]) == 0
    assert glob.glob(f"{tmp_out}/store/year=*/service=*/month=*/*.parquet")
    for store, out in (([], "raw"), (["--store", f"{tmp_out}/store"], "stored")):
        assert main(["run", "zone_activity", "--tables", tiny, *store, "--out", f"{tmp_out}/{out}"]) == 0
    raw, stored = (sorted(spark.read.parquet(f"{tmp_out}/{out}").collect()) for out in ("raw", "stored"))
    assert raw == stored
    with pytest.raises(SystemExit):
        main(["run", "zone_centroids", "--tables", tiny, "--store", f"{tmp_out}/store", "--out", f"{tmp_out}/none"])
    with open(f"{tmp_out}/notes.txt", "w") as file:
        file.write("no delivery")
    assert main(["ingest", "--files", tmp_out, "--store", f"{tmp_out}/other"]) == 0
    assert "notes.txt: not a delivery name" in capsys.readouterr().out
