"""Predefined jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that write data accept an ``output`` directory, which defaults to a new directory under the
cluster's checkpoint directory.
"""
