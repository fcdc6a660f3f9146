"""Reconciliation and classification of billing-bot work on Apache Spark.

The library reads a period's work lists, bot run reports, posted codes and
document listings, joins them into one evidence table per audit profile and
labels each row with a status, category and comment using three chained
decision trees.  Everything is expressed as DataFrame transformations so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
