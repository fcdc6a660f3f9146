"""Runnable audit jobs.

Each job takes a ``SparkSession`` and the root folder of the input tables
(plus its own parameters), reads what it needs, writes its stage tables where
the job is a stage of the audit, and returns the result as a DataFrame.
"""
