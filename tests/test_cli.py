from marquee.plans import cli


def test_daily_run_from_the_command_line(spark, data_dir, scratch):
    code = cli.main(["daily", "--source", f"{data_dir}/sf0.001", "--warehouse", f"{scratch}/wh",
                     "--log", f"{scratch}/log", "--staging", f"{scratch}/staging", "--batch", "run_2024-03-01"])
    # The smallest tables hold fewer than 1000 movies, so the verdict is FAILED after logging.
    assert code == 1
    assert spark.read.parquet(f"{scratch}/log").count() == 7
