"""Catalog tables stored as Parquet, one folder of ``<name>.parquet`` per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of raw sensor rows, as uploaded.
READING_SCHEMA = (
    "reading_id bigint, upload_id string, sensor_id string, udi int, product_id string, product_type string, "
    "reading_time string, received_at timestamp_ntz, air_temperature_k double, process_temperature_k double, "
    "rotational_speed_rpm int, torque_nm double, tool_wear_min int, coolant_flow_lpm double, extra_features string, "
    "machine_failure int, twf int, hdf int, pwf int, osf int, rnf int")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one catalog table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
