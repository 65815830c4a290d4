"""Predefined jobs that run on a folder of input tables.

Each job takes a SparkSession and the input folder, ``sf_dir``, and returns a DataFrame. Jobs that
write output also take an ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``sql`` folder has plain SQL equivalents of most jobs for testing.
"""
