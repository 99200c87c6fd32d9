"""The command line runs a job by name and writes versions, never over existing output."""

import tempfile

import pytest

from ratewise.__main__ import find_job, job_options, main
from ratewise.operators import sinks
from ratewise.operators.als import AlsParams
from ratewise.plans import bundle_updates, ratings, saved_runs, serving, training


def test_job_names_map_to_jobs():
    assert find_job("item-popularity") is ratings.item_popularity
    assert find_job("batch_score_all_users") is serving.batch_score_all_users
    assert find_job("publish-best-run") is saved_runs.publish_best_run
    assert find_job("top-up-bundle") is bundle_updates.top_up_bundle


def test_runs_and_writes_versions(spark, tiny, capsys):
    out = tempfile.mkdtemp(prefix="ratewise-cli-") + "/pop"
    assert main(["item-popularity", "--data", tiny, "--out", out]) == 0
    first = sinks.latest_version(spark, out)
    assert main(["item-popularity", "--data", tiny, "--out", out, "--format", "csv"]) == 0
    second = sinks.latest_version(spark, out)
    assert first != second
    assert spark.read.parquet(first).count() == spark.read.option("header", True).csv(second).count()
    assert main(["serve-user", "--data", tiny, "--k", "3"]) == 0
    printed = capsys.readouterr().out.strip().splitlines()
    assert printed[-3].startswith(" 1. ") and printed[-1].startswith(" 3. ")


def test_options_reach_the_job_and_unknown_ones_fail():
    assert job_options(ratings.min_activity_filter, ["n=7"], None) == {"n": 7}
    assert "k" in job_options(find_job("als-hyperparameter-sweep"), ["out-dir=/x"], 20)
    with pytest.raises(SystemExit, match="has no option k"):
        job_options(ratings.item_popularity, [], 20)
    with pytest.raises(SystemExit):
        main(["item-popularity", "--data", "x", "--format", "text"])
    given = job_options(training.train_als_run, ['params={"rank": 4, "maxIter": 2}'], None)
    assert given == {"params": AlsParams(rank=4, maxIter=2)}
    with pytest.raises(SystemExit, match="model parameters are rank"):
        job_options(training.train_als_run, ['params={"ranks": 4}'], None)


def test_serves_a_user_from_a_training_run(spark, tiny, tmp_path, capsys):
    run = f"{tmp_path}/run"
    assert main(["train-als-run", "--data", tiny, "--set", f"run-dir={run}", "--set", 'params={"rank": 4}']) == 0
    capsys.readouterr()
    assert main(["serve-user", "--run", run, "--k", "2"]) == 0
    printed = capsys.readouterr().out.strip().splitlines()
    assert printed[-2].startswith(" 1. ") or printed[-2].startswith("1. ")


def test_loads_rating_files(spark, tmp_path, capsys):
    tmp_path.joinpath("in").mkdir()
    tmp_path.joinpath("in", "a.csv").write_text(
        'userId,movieId,rating,timestamp\n1,2,4.0,5\n1,3,"4,5",5\n1,4,3.0,\nuserId,movieId,rating,timestamp\n')
    assert main(["load-rating-files", "--data", f"{tmp_path}/in", "--out", f"{tmp_path}/report"]) == 0
    report = spark.read.parquet(sinks.latest_version(spark, f"{tmp_path}/report")).orderBy("stage").collect()
    assert [tuple(r) for r in report] == [("bronze", 4, 1, 3, 2, 3.5), ("silver", 2, 1, 2, 2, 3.5)]
