"""quarry: PySpark jobs for retail baskets, sales series, listings, auctions,
vehicle prices, case documents and labelled audio datasets.

Every job is a plain function from DataFrames (or table locations) to a
DataFrame, expressed with Spark SQL / DataFrame operators so Catalyst can push
filters and prune columns down to the Parquet scans.
"""

__version__ = "0.1.0"
