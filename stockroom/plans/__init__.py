"""The shop's jobs: reports, checks, changes, ingestion, document reshaping
and analytics.  Every job takes ``(spark, folder)`` where ``folder`` holds
the tables as Parquet, and returns a DataFrame."""
