"""Spark-native recommender analytics.

Operators for explicit-rating recommenders written against the PySpark DataFrame API:
rating cleaning and profiling, distributed id indexing, reproducible splits, ALS training
and sweeps, latent-factor and popularity candidates, seen-item exclusion, popularity
blending, filtered and enriched top-k serving, ranking and rating metrics, run registries
and topic modelling of review text.
"""

__version__ = "0.1.0"
