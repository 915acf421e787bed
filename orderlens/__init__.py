"""orderlens: customer analytics for online-shop order data on Apache Spark.

The package loads, cleans and validates raw shop tables; segments buyers by
recency, frequency and spend; reports what each segment is worth, where it
lives and what it buys; measures monthly cohort retention; and projects the
return of win-back and welcome campaigns. Every capability is a function that
takes DataFrames (or a table folder) and returns a DataFrame, built from
Spark's own operators so that Catalyst plans it and the cluster runs it.

Modules:
    functions  column expressions (time parsing, exact money, exact rounding)
    sources    raw table schemas, readers, writers and table sets
    operators  reusable building blocks (cleaning, lookups, tiles, top-k, checks)
    plans      the end-to-end analyses
    streaming  incremental versions of the ingest and running metrics
"""

__version__ = "0.1.0"
