"""DataFrame-in, DataFrame-out building blocks: scoring, ranking, popularity, splits, indexing,
metrics, cleaning, ALS, text and sinks. Jobs in ``ratewise.plans`` compose them."""
