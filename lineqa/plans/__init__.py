"""End-to-end jobs bound to a folder of catalog tables.

Every job takes ``(spark, data_dir, **parameters)``, reads the tables it
needs from ``data_dir`` and returns a DataFrame; nothing is collected. Where
a job's result can be stated in SQL, the module carries that statement as a
constant next to the job (DuckDB dialect, tables as views by name); the tests
compare the two.
"""
