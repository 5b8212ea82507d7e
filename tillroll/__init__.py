"""tillroll: retail basket, coupon, campaign and household-churn analytics on Spark.

Every operator takes Spark DataFrames and returns a DataFrame built from Spark SQL
built-ins and ``pyspark.ml``, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
