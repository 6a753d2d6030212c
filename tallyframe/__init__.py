"""tallyframe: credit-risk, fraud, collections and content-catalog analytics on Spark.

Every job is a plain function from DataFrames (or a table folder) to a
DataFrame, built with the DataFrame API so Catalyst plans, prunes and
pushes filters down to the Parquet scan.
"""

__version__ = "0.1.0"
