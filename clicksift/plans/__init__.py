"""Query plans: each function takes ``(spark, data_dir)``, reads the input
tables found in ``data_dir`` and returns the result DataFrame lazily."""
