"""epizone: a Spark-native batch and streaming pipeline for per-location epidemic reports.

Raw case files and an indicator table are landed in a raw zone, cleaned and joined into a
continent-partitioned trusted zone, and summarised into refined reports (group totals,
numeric summaries, top-k rankings, grouped correlations, development-index bands and
k-means segments) that can be registered as catalog tables, queried in SQL or returned as
JSON records.  Every step is a DataFrame function; only pipelines touch storage.
"""

__version__ = "0.1.0"
