"""Dense surrogate keys that never change once assigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.ordered import number_rows


def assign_surrogate_keys(
    df: DataFrame, existing_df: DataFrame | None, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the distinct non-null natural keys missing from a dimension, with new surrogate keys.

    Surrogate keys continue from the existing maximum and are assigned in natural key order.
    """
    new_keys_df = (
        df.select(natural_key).where(F.col(natural_key).isNotNull()).distinct()
    )
    max_key = F.lit(0)
    if existing_df is not None:
        new_keys_df = new_keys_df.join(existing_df, natural_key, "left_anti")
        max_key = F.coalesce(existing_df.agg(F.max(surrogate_key)).scalar(), max_key)
    numbered_df = number_rows(new_keys_df, [natural_key], surrogate_key)
    return numbered_df.select(
        natural_key, (F.col(surrogate_key) + max_key).cast("int").alias(surrogate_key)
    )
