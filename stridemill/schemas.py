"""Column names and declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Three-axis acceleration from the back and thigh sensors, in g.
CHANNELS = ("back_x", "back_y", "back_z", "thigh_x", "thigh_y", "thigh_z")

# All annotated activity codes, and the default training labels: walking, standing, sitting.
KNOWN_LABELS = (1, 2, 3, 4, 5, 6, 7, 8)
SELECTED_LABELS = (1, 6, 7)

# Classifier names, in tie-break order for models with equal accuracy.
MODEL_NAMES = ("random_forest", "logistic_regression", "svm")

# Run names logged by each stage. Training runs append the model name to the prefix.
PREPROCESSING_RUN = "data_preprocessing"
TRAINING_RUN_PREFIX = "training_"
EVALUATION_RUN = "model_evaluation"

READINGS_PER_SECOND = 50
WINDOW_SIZE = 20


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CHANNEL_COLUMNS = dict.fromkeys(CHANNELS, DoubleType())

PROCESSED_DATA = _schema(**_CHANNEL_COLUMNS, label=IntegerType())
LABELLED_WINDOWS = _schema(
    window_id=LongType(), **_CHANNEL_COLUMNS, label=IntegerType()
)

TABLES = {
    "sensor_readings": _schema(
        subject_id=LongType(),
        seq_no=LongType(),
        recorded_at=TimestampType(),
        **_CHANNEL_COLUMNS,
        label=IntegerType(),
        received_at=TimestampType(),
    ),
    "subject_files": _schema(
        file_id=LongType(),
        subject_id=LongType(),
        uploaded_at=TimestampType(),
        csv_text=StringType(),
    ),
    "feature_windows": _schema(
        window_id=LongType(),
        subject_id=LongType(),
        **_CHANNEL_COLUMNS,
        label=IntegerType(),
    ),
    "saved_models": _schema(
        model_id=LongType(),
        model_name=StringType(),
        saved_at=TimestampType(),
        model_json=StringType(),
    ),
    "window_predictions": _schema(
        eval_id=LongType(),
        model_name=StringType(),
        window_no=LongType(),
        subject_id=LongType(),
        label=IntegerType(),
        prediction=IntegerType(),
        scored_at=TimestampType(),
    ),
    "tracking_runs": _schema(
        run_id=LongType(),
        experiment_name=StringType(),
        run_name=StringType(),
        status=StringType(),
        started_at=TimestampType(),
        ended_at=TimestampType(),
    ),
    "run_entries": _schema(
        entry_id=LongType(),
        run_id=LongType(),
        kind=StringType(),
        entry_key=StringType(),
        value_double=DoubleType(),
        value_string=StringType(),
        logged_at=TimestampType(),
    ),
    "result_files": _schema(
        result_id=LongType(),
        written_at=TimestampType(),
        json_text=StringType(),
    ),
}
