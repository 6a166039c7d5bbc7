"""Job entry points for customer-retention analytics.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs only wire up inputs and
outputs. The processing logic lives in the operators, models and streams, which accept any DataFrame.
"""
