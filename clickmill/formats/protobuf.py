"""Encode and decode rows as Protocol Buffers messages, with the message type derived from a Spark schema.

Spark's built-in `to_protobuf` needs a connector and a compiled descriptor. This implementation is fully
vectorised: Arrow batches are encoded column by column, and decoded one field at a time across all messages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

try:
    from google.protobuf import descriptor_pb2
except ImportError:
    descriptor_pb2 = None

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VARINT, _FIXED64, _BYTES, _FIXED32 = 0, 1, 2, 5
_MAX_VARINT_BYTES = 10
# Maps each Spark type to its protobuf field type and wire type.
_FIELD_TYPES = {
    LongType(): ("TYPE_SINT64", _VARINT),
    IntegerType(): ("TYPE_SINT32", _VARINT),
    DoubleType(): ("TYPE_DOUBLE", _FIXED64),
    BooleanType(): ("TYPE_BOOL", _VARINT),
    StringType(): ("TYPE_STRING", _BYTES),
    BinaryType(): ("TYPE_BYTES", _BYTES),
}


@dataclass(frozen=True)
class ProtobufFormat:
    """A message type with one optional field per column of `schema`, numbered from 1 in column order.

    Nulls are omitted from the encoded message. Add columns only at the end, to keep the schema
    backward and forward compatible.
    """

    name: str
    schema: str

    def descriptor(self) -> bytes:
        """Return the serialised `FileDescriptorProto`, which describes the type to consumers in any language."""
        if descriptor_pb2 is None:
            raise ImportError("a descriptor needs the protobuf package")
        file_proto = descriptor_pb2.FileDescriptorProto(
            name=f"{self.name}.proto", syntax="proto2"
        )
        message_proto = file_proto.message_type.add(name=self.name)
        for number, column in enumerate(self._declared, 1):
            field_type, _ = _FIELD_TYPES[column.dataType]
            message_proto.field.add(
                name=column.name, number=number, label="LABEL_OPTIONAL", type=field_type
            )
        return file_proto.SerializeToString()

    def encode(self) -> Column:
        """Encode each row's schema columns as one binary message."""
        struct_type, tags = self._declared, self._tags

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pc.binary_join_element_wise(
                    *map(_encode_field, batch.flatten(), tags), b""
                )

        return F.arrow_udf(encode_batches, BinaryType())(
            F.struct(*struct_type.names).cast(struct_type)
        )

    def decode(self, binary_col: str) -> Column:
        """Decode each message to a struct, skipping unknown fields. Null or malformed messages decode to null."""
        struct_type, tags = self._declared, self._tags
        row_type = to_arrow_type(struct_type)

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield _decode_messages(batch, row_type, tags)

        return F.arrow_udf(decode_batches, struct_type)(binary_col)

    @property
    def _declared(self) -> StructType:
        struct_type = StructType.fromDDL(self.schema)
        for column in struct_type:
            if column.dataType not in _FIELD_TYPES:
                raise ValueError(
                    f"field {column.name} cannot be declared as {column.dataType.simpleString()}"
                )
        return struct_type

    @property
    def _tags(self) -> list[int]:
        return [
            number << 3 | _FIELD_TYPES[column.dataType][1]
            for number, column in enumerate(self._declared, 1)
        ]


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _scatter_with_nulls(values: pa.Array, is_valid: np.ndarray) -> pa.Array:
    """Scatter `values` to the positions where `is_valid` is true, filling the rest with null."""
    return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def _encode_varints(values: np.ndarray) -> pa.Array:
    """Encode integers as varints: 7-bit groups, least significant first, with the high bit as the continuation bit."""
    values = values.astype(np.uint64)
    shifted = values[:, None] >> np.arange(
        0, int(values.max(initial=1)).bit_length(), 7, np.uint64
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    encoded_bytes = (shifted & 0x7F).astype(np.uint8) | (shifted > 0x7F).astype(
        np.uint8
    ) << 7
    return _build_binary_array(encoded_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_field(column: pa.Array, tag: int) -> pa.Array:
    values = column.drop_null()
    if tag & 7 == _BYTES:
        parts = [
            _encode_varints(pc.binary_length(values).to_numpy()),
            values.cast(pa.binary()),
        ]
    elif tag & 7 == _FIXED64:
        parts = [
            _build_binary_array(
                values.to_numpy().astype("<f8"), np.full(len(values), 8)
            )
        ]
    else:
        integers = values.cast(pa.int64()).to_numpy()
        parts = [
            _encode_varints(
                integers
                if pa.types.is_boolean(column.type)
                else integers << 1 ^ integers >> 63
            )
        ]
    encoded_fields = pc.binary_join_element_wise(
        _encode_varints(np.array([tag]))[0], *parts, b""
    )
    return _scatter_with_nulls(
        encoded_fields, column.is_valid().to_numpy(zero_copy_only=False)
    ).fill_null(b"")


def _read_varints(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and end offsets of the varints at `starts`. An unterminated varint ends at `len(data)`."""
    values = np.zeros(len(starts), np.uint64)
    ends = starts.copy()
    active = np.arange(len(starts))
    for byte_index in range(_MAX_VARINT_BYTES):
        current_bytes = data.take(ends[active], mode="clip")
        values[active] |= (current_bytes & 0x7F).astype(np.uint64) << 7 * byte_index
        ends[active] += 1
        active = active[current_bytes > 0x7F]
    ends[active] = len(data)
    return values, ends


def _decode_messages(
    messages: pa.Array, row_type: pa.StructType, tags: list[int]
) -> pa.Array:
    sizes = pc.binary_length(messages).fill_null(0).to_numpy().astype(np.int64)
    message_list = pa.ListArray.from_arrays(
        [0, len(messages)], messages.cast(pa.binary()).fill_null(b"")
    )
    concatenated = pc.binary_join(message_list, b"")
    data = np.frombuffer(concatenated[0].as_py() + b"\0", np.uint8)
    message_ends = np.cumsum(sizes)
    cursors = message_ends - sizes
    is_malformed = messages.is_null().to_numpy(zero_copy_only=False)
    # Per field and message: the value's end offset (0 if the field is absent) and the varint that follows its tag.
    field_ends = np.zeros((len(tags), len(messages)), np.int64)
    field_varints = np.zeros((len(tags), len(messages)), np.uint64)
    while len(active := np.flatnonzero((cursors < message_ends) & ~is_malformed)):
        tag, value_start = _read_varints(data, cursors[active])
        (varint, varint_end), wire_type = _read_varints(data, value_start), tag & 7
        length = np.minimum(varint, len(data)).astype(np.int64)
        cursors[active] = np.select(
            [
                wire_type == _VARINT,
                wire_type == _FIXED64,
                wire_type == _BYTES,
                wire_type == _FIXED32,
            ],
            [varint_end, value_start + 8, varint_end + length, value_start + 4],
            len(data),
        )
        is_malformed[active] = (cursors[active] > message_ends[active]) | (
            tag >> 3 == 0
        )
        is_known = np.isin(tag, tags) & ~is_malformed[active]
        indices = (tag[is_known] >> 3).astype(np.int64) - 1, active[is_known]
        field_ends[indices], field_varints[indices] = (
            cursors[active[is_known]],
            varint[is_known],
        )
    columns = [
        _scatter_with_nulls(
            _decode_field_values(
                data, ends[ends > 0], varints[ends > 0], field.type, tag
            ),
            ends > 0,
        )
        for field, tag, ends, varints in zip(
            row_type, tags, field_ends, field_varints, strict=True
        )
    ]
    return pa.StructArray.from_arrays(
        columns, fields=list(row_type), mask=pa.array(is_malformed)
    )


def _decode_field_values(
    data: np.ndarray,
    ends: np.ndarray,
    varints: np.ndarray,
    arrow_type: pa.DataType,
    tag: int,
) -> pa.Array:
    if tag & 7 == _FIXED64:
        return pa.array(data[ends[:, None] + np.arange(-8, 0)].view("<f8").ravel())
    if tag & 7 == _BYTES:
        lengths = varints.astype(np.int64)
        byte_offsets = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        return _build_binary_array(data[byte_offsets], lengths).view(arrow_type)
    if pa.types.is_boolean(arrow_type):
        return pa.array(varints > 0)
    return pa.array((varints >> 1).view(np.int64) ^ -(varints & 1).view(np.int64)).cast(
        arrow_type, safe=False
    )
