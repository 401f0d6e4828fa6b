"""End-to-end jobs ``job(spark, data_dir) -> DataFrame`` over the tables of a data folder."""
