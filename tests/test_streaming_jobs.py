"""Streaming jobs on small hand-built files: edits, repeats, blanked fields and a restart."""

import datetime as dt
import pathlib
import tempfile

import pandas as pd

from ratewise.streaming import quiet_reviewers as quiet


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2021, 1, day, hour)


# Made-up review versions in load order. r1 moves from b1 to b2; r2 loses its stars; r3 is
# delivered twice; u1 reaches five distinct reviews with its fifth one (r6).
FIRST = [
    ("r1", "u1", "b1", 4.0, 0, t(1), t(1, 1), "good"),
    ("r2", "u1", "b1", 5.0, 0, t(1), t(1, 2), "great"),
    ("r3", "u2", "b1", 3.0, 0, t(2), t(2, 1), "ok"),
    ("r3", "u2", "b1", 3.0, 0, t(2), t(2, 1), "ok"),
]
SECOND = [
    ("r1", "u1", "b2", 2.0, 0, t(1), t(3, 1), "edited"),
    ("r2", "u1", "b1", None, 0, t(1), t(3, 2), "no stars"),
    ("r4", "u1", "b2", 1.0, 0, t(3), t(3, 3), "meh"),
    ("r5", "u1", "b2", 2.0, 0, t(3), t(3, 4), "hm"),
    ("r6", "u1", "b3", 5.0, 0, t(4), t(4, 1), "yes"),
    ("r3", "u2", "b1", 3.0, 0, t(2), t(2, 1), "ok"),
]


def test_a_silence_is_reported_once_whatever_arrives_late():
    day = 86_400_000_000
    known = pd.DataFrame({"user_id": ["a", "b", "c"], "loaded_us": [5 * day] * 3, "reviews": [2, 1, 4],
                          "reported": [True, False, False]})
    times = pd.DataFrame({"user_id": ["a", "a", "b", "b", "d", "d"],
                          "loaded_us": [4 * day, 9 * day, 7 * day, 8 * day, day, 3 * day], "reviews": [1, 1, 0, 1, 1, 2]})
    after, ended = quiet.follow_reviewers(known, times, day)
    assert after.values.tolist() == [["a", 9 * day, 4, False], ["b", 8 * day, 2, False], ["c", 5 * day, 4, False],
                                     ["d", 3 * day, 3, False]]
    assert ended[["user_id", "loaded_us", "reviews"]].values.tolist() == [["b", 5 * day, 1], ["d", day, 1]]
