"""feedgate: bulk record import and validation on Apache Spark.

Typed feeds are validated, checked against lookup key sets, split into
inserts and updates, de-duplicated, keyed and fanned out to target tables,
with quarantines and run reports along the way. Everything is expressed
with DataFrames, Spark SQL and Structured Streaming so that the same code
runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
