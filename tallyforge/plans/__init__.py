"""Spark jobs, grouped by business domain.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that also write models,
reports or tables take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs that can be expressed in SQL have an equivalent DuckDB query alongside them, in a ``.sql`` file of the same name.
"""
