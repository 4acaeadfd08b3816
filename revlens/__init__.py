"""Review and rating analytics on Spark.

Operators take DataFrames of reviews (and of product and lookup tables) and
return lazy DataFrames built from Spark's own functions; jobs in
``revlens.plans`` read tables, run operators and publish results; the
``revlens.streaming`` module keeps results current as data lands.
"""

__version__ = "0.1.0"
