"""Jobs: each reads named tables from a folder of ``<table>.parquet`` files.

``tripkit.plans.core`` holds the report family, ``tripkit.plans.runs`` the
publishing runs, and the other modules the audits and analyses. Every job
is a function ``(spark, tables_dir) -> DataFrame``; some also take output or
checkpoint folders.
"""
