"""Label encoding and subject-level fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridemill.operators.joins import broadcast_if_small
from stridemill.operators.ordering import with_row_index


class LabelIndex:
    """Map a DataFrame's distinct labels to zero-based indices in ascending numeric order."""

    def __init__(self, df: DataFrame):
        labels = df.select("label").filter(col("label").isNotNull()).distinct()
        classes, self.n_classes = with_row_index(labels, ["label"], "class_index")
        self._classes = classes.withColumn(
            "class_index", col("class_index").cast("int")
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``label`` with ``class_index``, dropping rows with null or unknown labels."""
        return df.join(broadcast_if_small(self._classes, self.n_classes), "label").drop(
            "label"
        )

    def decode(self, df: DataFrame, output_col: str) -> DataFrame:
        """Look up the label for each ``class_index`` and add it as ``output_col``."""
        classes = self._classes.withColumnRenamed("label", output_col)
        return df.join(broadcast_if_small(classes, self.n_classes), "class_index")


def with_subject_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Assign subjects to zero-based folds round-robin in ID order, dropping null subjects."""
    subjects = df.select("subject_id").filter(col("subject_id").isNotNull()).distinct()
    indexed_df, n_subjects = with_row_index(subjects, ["subject_id"], "seat")
    folds = indexed_df.select(
        "subject_id", (col("seat") % n_folds).cast("int").alias("fold")
    )
    return df.join(broadcast_if_small(folds, n_subjects), "subject_id")
