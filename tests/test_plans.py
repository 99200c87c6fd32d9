"""Physical plans of the jobs: no pair-emitting joins, and top-k cut before the shuffle."""

import pytest

from ratewise.plans import evaluation, ratings, reports, serving


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [serving.top_k_dot_product, ratings.popular_in_city,
                                 evaluation.per_user_ranking_metrics],
                         ids=lambda f: f.__name__)
def test_top_k_uses_a_group_limit(spark, tiny, job):
    plan = physical_plan(job(spark, tiny))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [serving.top_k_dot_product, ratings.popular_in_city],
                         ids=lambda f: f.__name__)
def test_top_k_is_limited_before_the_shuffle(spark, tiny, job):
    lines = physical_plan(job(spark, tiny)).splitlines()
    first_shuffle = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[first_shuffle + 1:])


RATING_JOBS = [ratings.business_ratings_extract, ratings.min_activity_filter,
               ratings.interaction_dedupe, ratings.item_popularity, ratings.truth_sets,
               ratings.global_split, ratings.cold_start_report, serving.cold_user_fallback,
               evaluation.bundle_ranking_evaluation, reports.user_activity_profile]


@pytest.mark.parametrize("job", RATING_JOBS, ids=lambda f: f.__name__)
def test_rating_jobs_never_read_review_text(spark, tiny, job):
    plan = physical_plan(job(spark, tiny))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("text_norm" in line for line in schemas)


def test_popular_items_are_looked_up_by_place(spark, tiny):
    # Users get their k places first, so no candidate has to be excluded or cut after the lookup.
    plan = physical_plan(ratings.popularity_recommender(spark, tiny))
    assert "BroadcastHashJoin [place" in plan
    assert "LeftAnti" not in plan
