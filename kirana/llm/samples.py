"""Bounded, repeatable samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PARTS = 256


def label_sample(labelled: DataFrame, id_column: str, label_column: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of every label, chosen by a hash of the id, so every run takes the same.

    Returns (id, label), small enough to broadcast as long as there are few labels.  Rows with a
    null id or label are left out.  The first rows are found within parts of a label before they
    meet, as one label may hold most rows.
    """
    rows = (labelled.select(labelled[id_column].alias("id"), labelled[label_column].alias("label"))
            .where("id is not null and label is not null").withColumn("order", F.xxhash64("id", F.lit(17))))
    for group in (["label", F.pmod(F.xxhash64("id"), F.lit(PARTS))], ["label"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order", "id"))
        rows = rows.withColumn("place", place).where(F.col("place") <= per_label).drop("place")
    return rows.drop("order")
