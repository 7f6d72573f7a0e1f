"""Column names, table schemas and the value ranges shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Model inputs, in the order the tree ensembles index them.
FEATURES = ["ETo", "VPD", "soil_moisture", "soil_temp", "categorie"]

# Measures of the daily training table, in table order.
DAILY_MEASURES = ["tmean", "tmin", "tmax", "humidite", "Ra", "ETo", "VPD",
                  "soil_temp", "soil_moisture"]

TRAINING_COLUMNS = ["site_id", "date"] + DAILY_MEASURES + [
    "categorie", "pump_status", "irrigation_volume"]

# Physical range of every model input of the training table: (low, high).
INPUT_RANGES = {
    "tmean": (5.0, 45.0),
    "tmin": (0.0, 40.0),
    "tmax": (10.0, 50.0),
    "humidite": (20.0, 95.0),
    "Ra": (10.0, 45.0),
    "ETo": (0.5, 12.0),
    "VPD": (0.1, 5.0),
    "soil_temp": (5.0, 40.0),
    "soil_moisture": (10.0, 70.0),
    "categorie": (1, 3),
}

# Volume labels live in [0, 15] mm/day.
VOLUME_RANGE = (0.0, 15.0)

# Bounds applied to ground-station measures before use.
STATION_RANGES = {
    "tmin": (-5.0, 30.0),
    "tmax": (10.0, 45.0),
    "tmean": (0.0, 40.0),
    "humidite": (20.0, 100.0),
    "ETo": (0.5, 12.0),
    "solar_radiation": (5.0, 45.0),
    "wind_speed": (0.0, 10.0),
    "soil_temp": (0.0, 40.0),
    "soil_moisture": (10.0, 50.0),
}

# Crop water-demand classes: (categorie, crop coefficient Kc, base root depth in cm).
CROP_CLASSES = [
    (1, 0.95, 120),
    (2, 1.10, 60),
    (3, 1.20, 80),
]

# Satellite parameter names and the daily column each one fills.
SATELLITE_PARAMETERS = {
    "T2M": "tmean",
    "T2M_MIN": "tmin",
    "T2M_MAX": "tmax",
    "RH2M": "humidite",
    "TS": "soil_temp",
    "GWETROOT": "soil_moisture",
}

# Default value a satellite payload uses for a missing day.
SATELLITE_FILL_VALUE = -999.0

# Constants the field controllers use when no live weather feeds the model.
DEVICE_DEFAULT_ETO = 8.84
DEVICE_DEFAULT_VPD = 0.59

# Raw reading of a lost soil-temperature probe.
PROBE_LOST = -999.0


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


D, I, L, S = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType()
DT, TS = T.DateType(), T.TimestampType()

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "weather_payloads": _struct(
        ("fetch_id", L), ("site_id", L), ("lat", D), ("lon", D), ("fetched_at", TS),
        ("start_date", DT), ("end_date", DT), ("payload", S)),
    "station_daily": _struct(
        ("site_id", L), ("date", DT), ("station_id", I), ("lat", D), ("tmin", D),
        ("tmax", D), ("tmean", D), ("humidite", D), ("ETo", D), ("solar_radiation", D),
        ("wind_speed", D), ("soil_temp", D), ("soil_moisture", D)),
    "soil_survey": _struct(
        ("site_id", L), ("date", DT), ("soil_temp", D), ("soil_moisture", D),
        ("soil_ph", D), ("soil_ec", D), ("nitrogen", D), ("phosphorus", D),
        ("potassium", D), ("soil_type", S)),
    "crop_plantings": _struct(
        ("site_id", L), ("date", DT), ("categorie", I), ("crop_name", S), ("Kc", D),
        ("root_depth_cm", I), ("growth_stage", I), ("soil_type", S)),
    "irrigation_log": _struct(
        ("site_id", L), ("date", DT), ("days_since_irrigation", I),
        ("last_irrigation_volume_mm", D), ("irrigation_method", S)),
    "labelled_days": _struct(
        ("site_id", L), ("date", DT), ("tmean", D), ("tmin", D), ("tmax", D),
        ("humidite", D), ("Ra", D), ("ETo", D), ("VPD", D), ("soil_temp", D),
        ("soil_moisture", D), ("categorie", I), ("pump_status", I),
        ("irrigation_volume", D)),
    "model_trees": _struct(("model", S), ("version", I), ("tree_id", I), ("dump", S)),
    "model_cards": _struct(
        ("model", S), ("version", I), ("kind", S), ("link", S), ("base_margin", D),
        ("comparison", S), ("features", T.ArrayType(S)), ("feature_mean", T.ArrayType(D)),
        ("feature_scale", T.ArrayType(D)),
        ("params", _struct(("n_trees", I), ("max_depth", I), ("learning_rate", D),
                           ("subsample", D), ("colsample", D), ("seed", I))),
        ("trained_at", TS), ("train_rows", L), ("test_rows", L), ("note", S)),
    "sensor_readings": _struct(
        ("device_id", L), ("ts", TS), ("seq", L), ("adc", I), ("soil_temp", D),
        ("received_at", TS)),
    "app_updates": _struct(
        ("device_id", L), ("ts", TS), ("seq", L), ("channel", S), ("value", I),
        ("received_at", TS)),
    "weather_responses": _struct(
        ("device_id", L), ("ts", TS), ("status", I), ("payload", S), ("received_at", TS)),
    "tank_readings": _struct(
        ("device_id", L), ("ts", TS), ("seq", L), ("echo_us", L), ("cmd1", I), ("cmd2", I),
        ("received_at", TS)),
}

TRAINING_SCHEMA = TABLE_SCHEMAS["labelled_days"]
