"""Column functions and input normalisation on deliberately awkward values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise.functions import categories_array, hash_fraction, strict_double, strict_int, word_tokens
from ratewise.plans.movies import parse_event_time, rejection_reason
from ratewise.sources.bundle import normalize_map
from ratewise.sources.reviews import current_ratings, to_rating_shape


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_numbers(spark):
    got = one_col(spark, [" 42 ", "+7", "-3", "007", "4.5", "", None, "1e3", "99999999999",
                          "tt12", "userId"], strict_int)
    assert got == [42, 7, -3, 7, None, None, None, None, None, None, None]
    got = one_col(spark, [" 3.5 ", "4,5", "NA", "five", "NaN", "0", "-1", "10", ".5", "3."],
                  strict_double)
    assert got == [3.5, None, None, None, None, 0.0, -1.0, 10.0, 0.5, 3.0]


def test_rejection_reasons_in_order(spark):
    rows = [("userId", "movieId", "rating", "timestamp"), ("", "1", "3.0", "1"),
            ("1", "tt1", "3.0", "1"), ("1", "1", "4,5", "1"), ("1", "1", "0", "1"),
            ("1", "1", "10", "1"), ("1", "1", "3.5", "1")]
    df = spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string")
    got = [r[0] for r in df.select(rejection_reason(df)).collect()]
    assert got == ["header", "bad_user", "bad_item", "bad_rating", "nonpositive_rating",
                   "out_of_range", None]


def test_event_times_in_both_forms(spark):
    got = one_col(spark, ["1660755675", "2020-07-18 11:12:23", "", "yesterday"], parse_event_time)
    assert got[0] == dt.datetime(2022, 8, 17, 17, 1, 15)
    assert got[1] == dt.datetime(2020, 7, 18, 11, 12, 23)
    assert got[2] is None and got[3] is None


def test_categories_and_tokens(spark):
    got = one_col(spark, [" Pizza,  Thai , ,", None, "", "A,a, B"], categories_array)
    assert got == [["pizza", "thai"], [], [], ["a", "a", "b"]]
    got = one_col(spark, ["Crème brûlée, OK? a_b x 12", None], word_tokens)
    assert got == [["cr", "me", "br", "ok", "a_b", "12"], []]


def test_hash_fraction_is_in_unit_interval(spark):
    df = spark.range(2000).select(hash_fraction(42, F.col("id")).alias("h"))
    lo, hi = df.agg(F.min("h"), F.max("h")).first()
    assert 0.0 <= lo < 0.01 and 0.99 < hi < 1.0


def test_rating_shapes(spark):
    biz = spark.createDataFrame([("u", "b", 4.0)], "user_id string, business_id string, stars double")
    assert to_rating_shape(biz).columns == ["user_id", "item_id", "rating"]
    other = spark.createDataFrame([("u", 1)], "who string, what int")
    with pytest.raises(ValueError, match="who"):
        to_rating_shape(other)


def test_current_ratings_takes_latest_version_then_drops_nulls(spark):
    t = dt.datetime
    rows = [("r1", "u", "b", 3.0, t(2020, 1, 1)), ("r1", "u", "b", None, t(2020, 2, 1)),
            ("r2", "u", "c", 2.0, t(2020, 1, 1)), ("r2", "u", "c", 5.0, t(2020, 3, 1)),
            ("r2", "u", "c", 5.0, t(2020, 3, 1))]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, "
                                     "stars double, loaded_at timestamp")
    assert [tuple(r) for r in current_ratings(df).collect()] == [("u", "c", 5.0)]


def test_map_normalisation(spark):
    legacy = spark.createDataFrame([("b1", 0), ("b1", 0)], "business_id string, itemIndex long")
    assert [tuple(r) for r in normalize_map(legacy, "item").collect()] == [("b1", 0)]
    both = spark.createDataFrame([("x", "b1", 0)], "item_id string, business_id string, itemIndex long")
    assert normalize_map(both, "item").first()["item_id"] == "x"
    broken = spark.createDataFrame([("u1",)], "user_id string")
    with pytest.raises(ValueError, match="user_idx"):
        normalize_map(broken, "user")
