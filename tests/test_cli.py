from landfall.__main__ import JOBS, TABLE_JOBS, main
from landfall.plans import reports
from tests.conftest import tables


def test_cli_lists_and_runs_a_job(spark, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == {*JOBS, *TABLE_JOBS}
    out = str(tmp_path / "verdict")
    assert main(["run_verdict", tables("odd"), out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    assert written == sorted(map(tuple, reports.run_verdict(spark, tables("odd")).collect()), key=repr)
