"""Jobs and reports over the source tables, each a function ``(spark, base_dir) -> DataFrame``."""
