"""Shuffle billions of small integer records by batching them into one message row per sender and address.

Only large payloads are compressed, each individually. Small ones are sliced from one buffer with vectorised
operations, so even with very many addresses this costs no more than a regular shuffle of one row per record.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from basketloom.llm.texts import Texts, run_offsets

MESSAGE_SCHEMA = "address int, sender int, parcel binary"

_MIN_COMPRESSION_BYTES = 2048
_PLAIN, _COMPRESSED = b"p", b"c"


def compress(data: np.ndarray) -> bytes:
    """Compress an array's bytes with Zstandard, favouring speed over compression ratio."""
    return zstandard.compress(data.tobytes(), 1)


def decompress(packed: bytes) -> np.ndarray:
    """Decompress the output of `compress` into a uint8 array."""
    return np.frombuffer(zstandard.decompress(packed), np.uint8)


def encode_payloads(
    payloads: Texts, compress_fn: Callable[[np.ndarray], bytes] = compress
) -> pa.Array:
    """Encode each payload as a binary value with a one-byte format tag, compressing the large ones."""
    is_large = np.diff(payloads.offsets) >= _MIN_COMPRESSION_BYTES
    bounds = zip(payloads.offsets[:-1][is_large], payloads.offsets[1:][is_large])
    compressed = [
        _COMPRESSED + compress_fn(payloads.data[start:stop]) for start, stop in bounds
    ]
    uncompressed = pc.binary_join_element_wise(
        _PLAIN, pc.if_else(is_large, b"", payloads.to_arrow()), b""
    )
    return pc.replace_with_mask(
        uncompressed, is_large, pa.array(compressed, pa.binary())
    )


def decode_payloads(
    values: pa.ChunkedArray, decompress_fn: Callable[[bytes], np.ndarray] = decompress
) -> Texts:
    """Decode the output of `encode_payloads` into the original payloads."""
    values = values.combine_chunks()
    is_compressed = pc.starts_with(values, _COMPRESSED)
    bodies = pc.binary_replace_slice(values, 0, 1, b"")
    decompressed = pa.array(
        [
            decompress_fn(body).tobytes()
            for body in bodies.filter(is_compressed).to_pylist()
        ],
        pa.binary(),
    )
    return Texts.of(pc.replace_with_mask(bodies, is_compressed, decompressed))


def serialize_records(columns: Sequence[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """Serialise each group of records. Compresses best if the first column is sorted and other values are small."""
    n_columns = len(columns)

    def delta_compress(data: np.ndarray) -> bytes:
        records = data.view(np.int64).reshape(-1, n_columns).copy()
        records[:, 0] = np.diff(records[:, 0], prepend=0)
        return compress(records.view(np.uint8).T)

    records = np.stack(columns, axis=1, dtype=np.int64)
    return encode_payloads(
        Texts(records.ravel().view(np.uint8), 8 * n_columns * offsets), delta_compress
    )


def deserialize_records(
    values: pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `serialize_records` into the original columns and offsets."""

    def delta_decompress(packed: bytes) -> np.ndarray:
        records = decompress(packed).reshape(8 * n_columns, -1).T.copy().view(np.int64)
        records[:, 0] = np.cumsum(records[:, 0])
        return records

    data, offsets = decode_payloads(values, delta_decompress)
    return data.view(np.int64).reshape(-1, n_columns).T.copy(), offsets // (
        8 * n_columns
    )


def pack_messages(sender: int, addresses: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Batch records into one `MESSAGE_SCHEMA` row per address, preserving record order within each."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order].astype(np.int32)
    offsets = run_offsets(addresses)
    return pa.table(
        {
            "address": addresses[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender, np.int32),
            "parcel": serialize_records([column[order] for column in columns], offsets),
        }
    )


def unpack_messages(
    messages: pa.Table, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sender of each record in the messages, and the deserialised record columns."""
    columns, offsets = deserialize_records(messages["parcel"], n_columns)
    return np.repeat(messages["sender"].to_numpy(), np.diff(offsets)), columns
