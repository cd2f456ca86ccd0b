"""Estimate a table's in-memory size in Spark's row format, independent of file compression."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Spark gives every value a fixed-width slot of this size. Variable-length data is stored after the slots.
SLOT_BYTES = 8


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the total size of `df` with a single aggregation that reads only variable-length columns."""
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    column_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in renamed_df.schema
    )
    return (
        renamed_df.agg(
            F.sum(reduce(operator.add, column_sizes, F.lit(SLOT_BYTES)))
        ).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            sizes = [F.octet_length(value)]
        case StructType():
            sizes = [
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ]
        case ArrayType(elementType=element_type):
            header_bytes = F.lit(SLOT_BYTES).cast("long")
            sizes = [
                F.aggregate(
                    value,
                    header_bytes,
                    lambda acc, x: acc + _estimate_value_bytes(x, element_type),
                )
            ]
        case MapType(keyType=key_type, valueType=value_type):
            extractors = {F.map_keys: key_type, F.map_values: value_type}
            sizes = [
                _estimate_value_bytes(extract(value), ArrayType(element_type))
                for extract, element_type in extractors.items()
            ]
        case _:
            sizes = []
    return reduce(
        operator.add, (F.coalesce(size, F.lit(0)) for size in sizes), F.lit(SLOT_BYTES)
    )
