"""churnlens: subscription-churn analytics on Apache Spark.

The library turns four raw feeds (labels, member profiles, payments and daily
listening logs) into a per-subscriber feature snapshot, trains and applies a
gradient-boosted churn classifier, publishes features to a key-value store,
scores requests, keeps prediction and feedback logs and builds a risk report.
Every job is a DataFrame or ``pyspark.ml`` plan, so it scales with the cluster.
"""

__version__ = "0.1.0"
