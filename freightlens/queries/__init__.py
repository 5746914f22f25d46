"""Named queries over a data directory. Each is a function that takes ``(spark, data_dir)``.

Queries apply the operators, models and jobs to the tables in the directory and normalize numeric
columns to ``double`` and ``bigint``. Those that write output take an optional ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory contains
equivalent SQL for most queries.
"""
