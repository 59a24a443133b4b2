"""Measure whether a DataFrame is small enough to broadcast.

Spark's own estimates come from compressed file sizes, which can understate a table's size a hundredfold. So before a
broadcast is forced, the in-memory size is estimated by summing the widths of all rows.
"""

from weakref import WeakKeyDictionary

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

MAX_BROADCAST_BYTES = 32 << 20
# In-memory size of a fixed-width value, a row header, or a pointer to a variable-length value.
_SLOT_BYTES = 8

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the session allows broadcasts and the rows take at most ``MAX_BROADCAST_BYTES`` in memory.

    This triggers a Spark job in which each task returns a single sum. Fixed-width columns are not read.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    if df not in _size_cache:
        variable_length_fields = [
            field for field in df.schema if _is_variable_length(field.dataType)
        ]
        fixed_bytes = _SLOT_BYTES * (len(df.schema) + 1)
        row_bytes = sum(
            (
                _variable_length_bytes(df[field.name], field.dataType)
                for field in variable_length_fields
            ),
            F.lit(fixed_bytes),
        )
        [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
        _size_cache[df] = total_bytes or 0
    return _size_cache[df] <= MAX_BROADCAST_BYTES


def _is_variable_length(kind: DataType) -> bool:
    return isinstance(kind, StringType | BinaryType | ArrayType | MapType | StructType)


def _variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed-width slot."""
    match kind:
        case StringType() | BinaryType():
            size = F.octet_length(value)
        case ArrayType() if not _is_variable_length(kind.elementType):
            size = _SLOT_BYTES * (F.array_size(value) + 1)
        case ArrayType():
            header_bytes = F.lit(_SLOT_BYTES).cast("bigint")
            element_sizes = F.transform(
                value,
                lambda element: _SLOT_BYTES
                + _variable_length_bytes(element, kind.elementType),
            )
            size = F.aggregate(element_sizes, header_bytes, lambda acc, x: acc + x)
        case MapType():
            keys_type = ArrayType(kind.keyType)
            values_type = ArrayType(kind.valueType)
            size = _variable_length_bytes(
                F.map_keys(value), keys_type
            ) + _variable_length_bytes(F.map_values(value), values_type)
        case StructType():
            size = sum(
                (
                    _SLOT_BYTES
                    + _variable_length_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                F.lit(_SLOT_BYTES),
            )
        case _:
            size = F.lit(0)
    return F.coalesce(size, F.lit(0)).cast("bigint")
