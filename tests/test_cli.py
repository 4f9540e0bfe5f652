from tillstar.__main__ import main
from tillstar.plans import warehouse as wh
from tillstar.session import new_workspace


def test_cli_runs_a_load_an_export_and_a_check(spark, odd, capsys):
    target = new_workspace(spark, "cli-warehouse")
    table = new_workspace(spark, "cli-analytics")
    assert main(["etl", "--sources", odd, "--target", target, "--batch-id", "1",
                 "--load-time", "2023-02-01 00:00:00"], spark=spark) == 0
    assert main(["etl", "--sources", odd, "--target", target, "--batch-id", "1",
                 "--load-time", "2023-02-01 00:00:00"], spark=spark) == 0
    assert main(["export", "--target", target, "--table", table], spark=spark) == 0
    staged = wh.read_table_current(spark, target, wh.STAGING_TABLE).count()
    assert spark.read.parquet(table).count() == staged > 0
    daily = new_workspace(spark, "cli-daily")
    for _ in range(2):
        assert main(["export", "--target", target, "--table", daily, "--new-only"], spark=spark) == 0
    assert spark.read.parquet(daily).count() == staged
    assert main(["check", "--sources", odd], spark=spark) == 1
    out = capsys.readouterr().out
    assert f"appended {staged} new rows" in out and "appended 0 new rows" in out
    assert "batch 1:" in out and "rejected 0 rows" in out and "purchases" in out
