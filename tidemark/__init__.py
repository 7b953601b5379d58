"""Spark-native market and sales analytics.

The package turns raw market statistics, trade events, landed CSV files and
sales records into checked, queryable tables.  Every job is a composition of
Spark DataFrame and Structured Streaming operators:

* ``sources``    -- reading named tables, landed files and their headers
* ``operators``  -- cleaning, quality rules, relational helpers, change feeds
* ``functions``  -- column-level helpers (casts, time truncation, JSON checks)
* ``plans``      -- the business datasets: market statistics, sales, orders,
                    risk metrics and document search, plus the refresh jobs
* ``streaming``  -- incremental file ingestion with schema drift handling and
                    checkpointed table copies
* ``sinks``      -- versioned, publish-on-success table storage
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
