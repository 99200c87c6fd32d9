"""Serving from the folder of a training run, and choosing among runs.

A run folder holds the model, its id maps, the pairs it was trained on and its metrics record, which
is all that serving reads. Scores are predicted ratings: the dot product plus the mean rating that
was taken off before the fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import dot_product
from ratewise.operators import sinks
from ratewise.operators.als import AlsParams
from ratewise.operators.metrics import mean_metrics, per_user_metrics, rating_errors
from ratewise.operators.scoring import top_k_by_dot_product
from ratewise.plans.evaluation import prepare_evaluation
from ratewise.plans.movies import prepare_explicit_silver
from ratewise.plans.serving import (REC_SCHEMA, best_matching, cohort_recommendations, describe,
                                    user_recommendations, with_lines)
from ratewise.plans.training import (SavedRun, load_run, prepare_training_data, run_training,
                                     save_full_run)
from ratewise.session import run_folder
from ratewise.sources.bundle import Bundle, bundle_from_frames
from ratewise.sources.cohort import clean_user_list
from ratewise.sources.reviews import training_ratings
from ratewise.sources.tables import read_table

# The parameter sets that are trained and compared before one is published.
CANDIDATE_RUNS = {
    "config": AlsParams(rank=16, regParam=0.1, maxIter=8),
    "code": AlsParams(rank=32, regParam=0.02, maxIter=15),
    "published": AlsParams(rank=64, regParam=0.1, maxIter=12),
}


def run_bundle(run: SavedRun) -> Bundle:
    return bundle_from_frames(run.user_map, run.item_map, run.model.userFactors,
                              run.model.itemFactors)


def _as_ratings(recs: DataFrame, run: SavedRun) -> DataFrame:
    return recs.withColumn("score", F.col("score") + F.lit(run.mean))


def serve_users(spark: SparkSession, run_dir: str, users: DataFrame, k: int = 10) -> DataFrame:
    """Top-k unseen items for every user of an uploaded list, or one row that says why not.

    Status: ``ok``, ``unknown_user`` (not in the run's user map), ``no_factor`` (mapped, but without
    a training rating) or ``no_recs`` (nothing unseen).
    """
    run = load_run(spark, run_dir)
    return _as_ratings(cohort_recommendations(run_bundle(run), run.seen, clean_user_list(users), k),
                       run)


def serve_user(spark: SparkSession, run_dir: str, user: str, k: int = 10) -> DataFrame:
    """Top-k unseen items for one user with a printable line per item, for
    ``serving.write_user_document``."""
    run = load_run(spark, run_dir)
    return with_lines(_as_ratings(user_recommendations(run_bundle(run), run.seen, user, k), run))


def export_recommendations(spark: SparkSession, run_dir: str, businesses: DataFrame, k: int = 10,
                           min_score: float | None = None, city: str | None = None,
                           categories: str | None = None, out_dir: str | None = None) -> DataFrame:
    """A run's recommendations with name, city and categories, written as CSV and read back.

    ``categories`` is a comma list of keywords, of which a business needs one.
    """
    run = load_run(spark, run_dir)
    meta = businesses.withColumnRenamed("business_id", "item_id")
    recs = _as_ratings(best_matching(run_bundle(run), run.seen, meta, k, None, city,
                                     categories.split(",") if categories else None), run)
    if min_score is not None:
        recs = recs.where(F.col("score") >= F.lit(float(min_score)))
    out = describe(recs, meta)
    path = sinks.write_version(out, out_dir or run_folder(spark, "run_export"), "csv",
                               sort_by=["user_id", "rank"])
    return sinks.read_csv(spark, path, out.schema).drop("rank")


def raw_ratings_to_recommendations(spark: SparkSession, data_dir: str, k: int = 10,
                                   out_dir: str | None = None) -> DataFrame:
    """From the raw ratings export to top-k lists of titles for every trained user.

    Writes the bronze and silver tables, trains a run on the silver ratings, and scores from what
    the run saved. Titles a user has in the silver ratings, in training or not, are left out. The
    lists are written as CSV, sorted by user and rank.
    """
    root = out_dir or run_folder(spark, "movie_recommendations")
    silver = prepare_explicit_silver(spark, data_dir, f"{root}/tables")
    record = run_training(spark, silver.where(F.col("item_id").isNotNull()), f"{root}/tables/silver",
                          run_dir=f"{root}/run", write_recs=False)
    run = load_run(spark, record["run_dir"])
    bundle = run_bundle(run)
    recs = _as_ratings(top_k_by_dot_product(bundle.users(), bundle.items(), k, exclude=silver), run)
    path = sinks.write_version(recs, f"{root}/recommendations", "csv", sort_by=["user_id", "rank"])
    return sinks.read_csv(spark, path, REC_SCHEMA)


def freeze_run(spark: SparkSession, run_dir: str, bundle_dir: str) -> str:
    """Make a run the current serving bundle of ``bundle_dir``; returns the bundle's folder.

    The folder is readable with ``load_bundle``. Earlier bundles stay, but are no longer current.
    """
    run = load_run(spark, run_dir)

    def write(folder: str) -> None:
        tables = {"bundle_user_map": run.user_map, "bundle_item_map": run.item_map,
                  "user_factors": run.model.userFactors, "item_factors": run.model.itemFactors,
                  "seen": run.seen}
        for name, table in tables.items():
            sinks.write_parquet(table, f"{folder}/{name}.parquet")
        sinks.write_text(spark.read.text(f"{run_dir}/metrics"), f"{folder}/metrics")

    return sinks.add_version(spark, bundle_dir, "bundle", write)


def save_bundle(bundle: Bundle, bundle_dir: str) -> str:
    """Write a bundle as the current one of ``bundle_dir``; earlier ones stay there."""
    def write(folder: str) -> None:
        for name, table in {"bundle_user_map": bundle.user_map, "bundle_item_map": bundle.item_map,
                            "user_factors": bundle.user_factors, "item_factors": bundle.item_factors}.items():
            sinks.write_parquet(table, f"{folder}/{name}.parquet")

    return sinks.add_version(bundle.user_map.sparkSession, bundle_dir, "bundle", write)


def retrain_or_keep(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None,
                    params: AlsParams = AlsParams(rank=64, regParam=0.1, maxIter=12)) -> DataFrame:
    """Train on everything before the evaluation's cutoff and serve the new model only if it ranks better.

    Both models are tested on the same later ratings, users and items: those that both know. The bundle
    in service is kept under ``out_dir``/serving; the new model becomes its next version if its NDCG is
    higher. Returns one row per model.
    """
    root = out_dir or run_folder(spark, "retraining")
    ev = prepare_evaluation(spark, data_dir, k, ratings_of=training_ratings)
    run = save_full_run(ev.history, f"{root}/run", f"{data_dir}/reviews.parquet", params)["run_dir"]
    saved = load_run(spark, run)
    models = {"bundle": (ev.bundle, 0.0), "retrained": (run_bundle(saved), saved.mean)}
    users = ev.bundle.users().select("user_id").join(saved.user_map.select("user_id"), "user_id").checkpoint()
    items = ev.bundle.items().select("item_id").join(saved.item_map.select("item_id"), "item_id").checkpoint()
    test = ev.later.join(users, "user_id").join(items, "item_id").select("user_id", "item_id", "rating").checkpoint()
    judged = users.join(ev.truth.select("user_id").distinct(), "user_id").checkpoint()
    rows = []
    for name, (bundle, mean) in models.items():
        known_users, known_items = bundle.users(), bundle.items().join(items, "item_id", "left_semi")
        scored = (test.join(known_users.withColumnRenamed("features", "_u"), "user_id")
                  .join(known_items.withColumnRenamed("features", "_i"), "item_id")
                  .select("rating", (dot_product("_u", "_i") + F.lit(mean)).alias("score")))
        error = rating_errors(scored).first()
        recs = top_k_by_dot_product(known_users.join(judged, "user_id", "left_semi"), known_items, k,
                                    exclude=ev.history)
        quality = mean_metrics(per_user_metrics(recs, ev.truth, k)).first()
        rows.append((name, error["n"], error["rmse"], quality["precision_at_k"], quality["recall_at_k"],
                     quality["ndcg_at_k"], quality["users"]))
    better = rows[1][5] > rows[0][5]
    save_bundle(ev.bundle, f"{root}/serving")
    if better:
        freeze_run(spark, run, f"{root}/serving")
    return spark.createDataFrame(
        [(*row, (row[0] == "retrained") == better) for row in rows],
        "model string, test_rows bigint, rmse double, precision_at_k double, recall_at_k double, "
        "ndcg_at_k double, users bigint, serve boolean")


def publish_best_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train each of ``CANDIDATE_RUNS`` on the same split, compare their records, freeze the best.

    Best is the highest NDCG, then precision, then the smallest name. Returns one row per run.
    """
    root = out_dir or run_folder(spark, "candidates")
    data = prepare_training_data(training_ratings(read_table(spark, data_dir, "reviews")))
    try:
        for name, params in CANDIDATE_RUNS.items():
            run_training(spark, data.rows, f"{data_dir}/reviews.parquet", params,
                         run_dir=f"{root}/runs/{name}", write_recs=False, data=data)
    finally:
        data.release()
    records = (spark.read.json([f"{root}/runs/{name}/metrics" for name in CANDIDATE_RUNS])
               .withColumn("run_name", F.element_at(F.split("run_dir", "/"), -1)))
    best = records.orderBy(F.col("metrics.ndcg_at_k").desc(), F.col("metrics.precision_at_k").desc(),
                           "run_name").first()
    freeze_run(spark, best["run_dir"], f"{root}/bundle")
    return records.select(
        "run_name", F.col("als_hparams.rank").cast("int").alias("rank"), "als_hparams.regParam",
        F.col("als_hparams.maxIter").cast("int").alias("maxIter"), "counts.users", "counts.items",
        "counts.rows", "counts.train_rows", "counts.test_rows", F.col("rmse").cast("double"),
        F.col("baseline_rmse").cast("double"), "metrics.precision_at_k", "metrics.recall_at_k",
        "metrics.ndcg_at_k", (F.col("run_name") == F.lit(best["run_name"])).alias("best"))
