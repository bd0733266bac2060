"""quarry: spec-driven ingestion of scraped question listings on Apache Spark.

Stored listing pages, JSON Lines landing files, fixed-width files and a legacy
Hive-text warehouse go in; checked, date-partitioned tables and reports come
out.  Every operator is a plain function over DataFrames; the caller owns the
SparkSession.
"""

__version__ = "0.1.0"
