"""Card-transaction fraud analytics on Spark.

Profile and explore labelled transaction history, derive model features,
train and evaluate class-weighted classifiers, score batches and live
streams through the same feature stage, keep an upserted prediction store
with replay-safe alerts, and answer the dashboard's reporting queries.
"""

__version__ = "0.1.0"
