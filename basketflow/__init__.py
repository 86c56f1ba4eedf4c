"""basketflow: a two-stage retail recommender expressed as Spark DataFrame jobs.

Stages: prepare the purchase log, retrieve candidates with rules and factor
models, merge them, build point-in-time features and labels, rank, blend and
render a top-k list per customer, then score the lists with ranking metrics.
Every operator is a lazy ``DataFrame -> DataFrame`` function; only model fits,
writes and index builds run jobs.
"""

__version__ = "0.1.0"
