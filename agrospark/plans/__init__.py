"""Named jobs: each takes ``(spark, base_dir)`` and returns its result as a DataFrame."""
