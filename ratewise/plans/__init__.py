"""Jobs: each takes a session and a data folder (plus options) and returns a DataFrame.

Modules group jobs by area: serving, evaluation, ratings, movies, training, registry, text,
bundle checks, the current-review table and reports. ``sql/`` holds DuckDB statements that
restate what many jobs return; the tests compare the two.
"""
