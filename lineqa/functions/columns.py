"""Column vocabularies of the sensor, line and image tables."""

# Sensor value columns of a reading, in table order.
SENSOR_COLUMNS = [
    "air_temperature_k", "process_temperature_k", "rotational_speed_rpm",
    "torque_nm", "tool_wear_min", "coolant_flow_lpm",
]

# The five sensors present in every sensor file; pair features and models use these.
CORE_SENSORS = SENSOR_COLUMNS[:5]

# Binary failure target followed by the five failure-mode targets.
TARGETS = ["machine_failure", "twf", "hdf", "pwf", "osf", "rnf"]
MODE_TARGETS = TARGETS[1:]
# Keys of the stored failure-mode map, in the same order as MODE_TARGETS.
MODE_KEYS = ["TWF", "HDF", "PWF", "OSF", "RNF"]

# Accepted spellings of a reading time, tried in this order (no zone).
READING_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "M/d/yyyy HH:mm"]

# Suffixes of image files, compared case-insensitively.
IMAGE_SUFFIXES = (".png", ".jpg", ".jpeg")

# Enumerations of the upload catalog.
FILE_TYPES = ["sensor_csv", "image"]
LABEL_TYPES = ["binary", "bbox", "mask"]
TASK_TYPES = ["binary_classification", "multi_label", "binary_and_multi_label"]

# Keys of the line frame that are never features.
LINE_KEYS = ["measurement_id", "upload_id", "lot_code"]
