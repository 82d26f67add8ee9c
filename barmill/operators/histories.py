"""Recursive calculations over daily histories that window functions cannot express."""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.schemas import Schema, arrow_schema, ddl


def map_security_histories(
    daily_df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: Schema
) -> DataFrame:
    """Apply ``func`` to pandas batches that each contain the full histories of many securities.

    ``daily_df`` has one row per ``isin`` and ``date``, so the date range bounds each history. In a
    batch, a security's rows are contiguous and sorted by date, and ``security`` is its zero-based
    index. Unlike ``applyInPandas``, this incurs Python overhead per batch rather than per security.
    """
    value_columns = [name for name in daily_df.columns if name not in ("isin", "date")]
    history = F.sort_array(F.collect_list(F.struct("date", *value_columns)))
    result_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            security_indices = batch["history"].value_parent_indices()
            rows = pa.Table.from_struct_array(batch["history"].flatten())
            rows = rows.append_column("security", security_indices)
            rows = rows.append_column("isin", batch["isin"].take(security_indices))
            result = func(rows.to_pandas())
            yield pa.RecordBatch.from_pandas(
                result, result_schema, preserve_index=False
            )

    return (
        daily_df.groupBy("isin")
        .agg(history.alias("history"))
        .mapInArrow(process_batches, ddl(schema))
    )
