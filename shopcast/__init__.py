"""shopcast: shopper behaviour features, purchase labels and purchase-day forecasts on Spark.

Operators are functions from DataFrames to DataFrames; `shopcast.jobs` wires them to the
shop's Parquet feeds with the standard dates.
"""

__version__ = "0.1.0"
