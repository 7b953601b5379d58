"""The business datasets and jobs: market statistics, trade files, events, sales,
orders, risk and search.  Each table-reading job has a ``run_<name>(spark, tables_dir)``."""
