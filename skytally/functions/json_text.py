"""Helpers for strict JSON output, with explicit nulls and no NaN or Infinity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from skytally.functions.measures import finite


def _nullify_non_finite_nested(value: Column, data_type: DataType) -> Column:
    match data_type:
        case DoubleType() | FloatType():
            return finite(value)
        case ArrayType(elementType=element_type):
            return F.transform(
                value, lambda item: _nullify_non_finite_nested(item, element_type)
            )
        case MapType(valueType=value_type):
            return F.transform_values(
                value, lambda _, item: _nullify_non_finite_nested(item, value_type)
            )
        case StructType(fields=fields):
            field_cols = (
                _nullify_non_finite_nested(value[f.name], f.dataType).alias(f.name)
                for f in fields
            )
            return F.when(value.isNotNull(), F.struct(*field_cols))
    return value


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, including inside arrays, maps and structs."""
    affected_types = (DoubleType, FloatType, ArrayType, MapType, StructType)
    return df.withColumns(
        {
            field.name: _nullify_non_finite_nested(F.col(field.name), field.dataType)
            for field in df.schema
            if isinstance(field.dataType, affected_types)
        }
    )


def to_json_with_nulls(value: Column | str) -> Column:
    """Serialize a struct, array or map to JSON, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
