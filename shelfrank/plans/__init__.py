"""Jobs: functions of ``(spark, data_dir)`` that run operators on a directory of input tables.

Each returns its result as a DataFrame. Jobs that also write tables, models or reports take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
