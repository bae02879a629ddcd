"""wattgrid: hourly electricity-market analytics on Spark DataFrames.

The package turns landed market reports (load, wind, prices, fuel mix, cleared
offers, gas prices) into staged hourly series, aligns them into one hourly
feature table, profiles that table and fits price models, all as DataFrame,
SQL and MLlib-style jobs that Spark plans and distributes.

Layout:
    functions  Column expressions (time parsing, offer prices, names)
    sources    Typed readers of the raw report tables and report files
    operators  Reusable DataFrame operators (latest landing, pivots, ordered
               series, statistics, linear algebra on Gram aggregates)
    plans      The market jobs composed from them (staging, hourly table,
               exploration, modelling, report catalogue and quality)
    streaming  Incremental and streaming maintenance of staged tables
"""

__version__ = "0.1.0"
