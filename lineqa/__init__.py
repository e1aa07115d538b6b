"""lineqa: manufacturing quality analytics on Spark.

Sensor readings, production-line frames, repair records and product images
are processed as Spark DataFrames: ingest into an upload-keyed catalog, audit
and repair data quality, synthesize and select features, forecast failures,
search and evaluate MLlib models, score images in batch or as a stream, and
compute plant KPIs.

Subpackages
-----------
functions   column-expression helpers (time parsing, hashing, finiteness, JSON)
sources     table, CSV and file-listing readers
operators   DataFrame -> DataFrame building blocks
plans       end-to-end jobs bound to a folder of tables
streaming   Structured Streaming jobs
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python UDFs defined here
    run on executors that do not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
