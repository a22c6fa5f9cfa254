"""Jobs: each reads the input tables under a base folder and runs one chain of operators.

Every job takes ``(spark, base_dir)`` and returns a DataFrame; jobs with side
outputs (written tables, saved models) write them under a fresh folder in the
session's shared folder (``spark.checkpoint.dir``).
"""
