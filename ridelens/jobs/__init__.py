"""Entry points `job(spark, data_dir) -> DataFrame` that read a data folder and run one analysis."""
