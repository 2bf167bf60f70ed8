"""Jobs: one function per job, ``job(spark, data_dir, ...) -> DataFrame``,
reading the landed tables of ``data_dir``."""
