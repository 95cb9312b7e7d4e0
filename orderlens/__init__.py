"""orderlens: marketplace order analytics on Spark.

Typed ingestion of the eight order tables and the analyses over them, each a
plain function from DataFrames to a lazy DataFrame built from Spark's own
expressions.  `orderlens.jobs` wraps every analysis as a job that reads a
dataset directory.
"""

__version__ = "0.1.0"
