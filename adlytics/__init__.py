"""adlytics: clickstream, advertising and text analytics on Spark.

The library turns raw action logs, ad-click records and text files into typed
tables and reports: top product categories and sessions, top ads per area,
word counts, grouped candy and salary reports, and Structured Streaming jobs for
click-fraud blacklisting, daily click totals and recent-click trends.

Every job is a DataFrame -> DataFrame function; the ``*_job(spark, folder)``
runners read the named Parquet tables from a folder and call them.
"""

__version__ = "0.1.0"
