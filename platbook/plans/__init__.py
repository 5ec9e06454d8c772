"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that persist data accept an ``output_dir`` and write each output to its own subdirectory (see ``sources.outputs``).
It defaults to a new directory under ``spark.checkpoint.dir``.
"""
