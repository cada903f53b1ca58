"""shelfcast: a retail sales-and-stock warehouse built as Spark DataFrame jobs.

The library lands raw sales, stock and customer feeds, keeps type-2 customer
history, builds daily and weekly facts (sales across channels, weeks of
supply, low-stock flags, distinct buyers), refreshes them incrementally or as
streams, and profiles and checks the data.  Every job is a function from
DataFrames to a DataFrame that Spark plans and runs.
"""

__version__ = "0.1.0"
