"""The command line lists and runs jobs."""

from storepulse.__main__ import jobs, main
from tests.conftest import sf_dir


def test_runs_a_job(spark, capsys, tmp_path):
    out = str(tmp_path / "top")
    assert main(["run", "top_products", sf_dir("0.001"), "--show", "5", "--write", out]) == 0
    assert "rank" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 5
