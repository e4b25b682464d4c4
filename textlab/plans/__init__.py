"""End-to-end jobs. Each public job has the signature ``job(spark, data_dir) -> DataFrame``."""
