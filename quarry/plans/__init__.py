"""End-to-end jobs over named tables; each takes ``(spark, base_dir)``."""
