"""Built-in analyses of a data folder; each is a function of ``(spark, data_dir)``."""
