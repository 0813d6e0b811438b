"""Service defaults: horizons, quantile levels, column names and object store layout."""

# Forecast horizons in steps: for training, for requests that omit one, and for monthly series.
TRAINING_HORIZON = 24
REQUEST_HORIZON = 3
MONTHLY_HORIZON = 12

# Quantile levels for responses, and for the median with its 80% prediction interval.
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
INTERVAL_QUANTILE_LEVELS = (0.1, 0.5, 0.9)

# Training time budget in seconds. No new work starts once it is exceeded.
TIME_LIMIT_S = 100

# Seasonal periods in steps, and the exponential smoothing factor (weight of the latest value).
READINGS_PER_DAY = 144
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
MONTHS_PER_YEAR = 12
SMOOTHING_WEIGHT = 0.3

# Measurement exports: target column, item ID column, and default item ID for files without that column.
TARGET_COLUMN = "ActivePower"
ITEM_COLUMN = "item_id"
DEFAULT_ITEM = "Turbine_1"

# Object store layout: URI scheme, key prefixes and model artifact names.
STORE_SCHEME = "s3://"
DATA_PREFIX = "data/"
MODELS_PREFIX = "models/"
BASE_MODELS_PREFIX = "models/base/"
ARCHIVE_SUFFIX = ".tar.gz"
CONFIG_FILE = "config.json"
WEIGHTS_FILE = "model.safetensors"
