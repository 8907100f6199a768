"""Static range asymmetric numeral system (rANS) codec (Duda 2013), interleaved to vectorize in NumPy (Giesen 2014).

A block's token ids are distributed round-robin across lanes. Each lane has a 64-bit state, and all lanes emit
32-bit words to a shared stream. The encoder periodically checkpoints all states, which splits the block into
independently decodable segments.
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starloom.llm.files import CorruptDataError
from starloom.llm.tasks import lengths_to_offsets
from starloom.llm.tokens import TOKEN_ID_DTYPE

MAX_LANES = 2048
CHECKPOINT_STEPS = 512

_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 32)

# Token count, lane count and CRC-32 of the segment's token ids.
_SEGMENT_HEADER = struct.Struct("<III")


@dataclass(frozen=True)
class FrequencyTable:
    """Token frequencies normalized to sum to a power of two. Unused token ids have frequency zero."""

    widths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize raw counts, giving every observed token id at least one slot."""
        num_symbols = int(np.count_nonzero(counts))
        num_slots = 1 << max(16, num_symbols.bit_length() + 4)
        frequencies = (counts / counts.sum() * (num_slots - num_symbols)).astype(
            np.int64
        ) + (counts > 0)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table produced by ``to_bytes``."""
        return cls(np.frombuffer(zlib.decompress(data), "<u4").astype(np.uint64))

    def to_bytes(self) -> bytes:
        """Serialize and compress the table."""
        return zlib.compress(self.widths.astype("<u4").tobytes(), 1)

    @cached_property
    def precision(self) -> np.uint64:
        """The number of bits in a slot index."""
        return np.uint64(int(self.widths.sum()).bit_length() - 1)

    @cached_property
    def starts(self) -> np.ndarray:
        """The cumulative frequency (first slot) of each token id."""
        return lengths_to_offsets(self.widths)[:-1].astype(np.uint64)

    @cached_property
    def owners(self) -> np.ndarray:
        """The lookup table from slot to token id."""
        return np.repeat(
            np.arange(len(self.widths), dtype=TOKEN_ID_DTYPE),
            self.widths.astype(np.int64),
        )


def encode(ids: np.ndarray, table: FrequencyTable) -> list[bytes]:
    """Encode a non-empty block of token ids into segments, each with a header, state checkpoint and encoded words."""
    num_lanes = min(MAX_LANES, -(-len(ids) // CHECKPOINT_STEPS))
    states = np.full(num_lanes, _STATE_LOWER_BOUND)
    precision = table.precision
    renorm_shift = np.uint64(64) - table.precision
    segments = []
    # rANS is last-in, first-out, so encode in reverse order.
    for start in reversed(range(0, len(ids), num_lanes * CHECKPOINT_STEPS)):
        segment_ids = ids[start : start + num_lanes * CHECKPOINT_STEPS]
        emitted = []
        for row in (
            np.pad(segment_ids, (0, -len(segment_ids) % num_lanes), "edge")
            .astype(np.intp)
            .reshape(-1, num_lanes)[::-1]
        ):
            frequencies = table.widths[row]
            (overflow_lanes,) = (states >> renorm_shift >= frequencies).nonzero()
            emitted.append(states[overflow_lanes])
            states[overflow_lanes] = emitted[-1] >> _WORD_BITS
            quotients, remainders = np.divmod(states, frequencies)
            states = (quotients << precision) + remainders + table.starts[row]
        header = _SEGMENT_HEADER.pack(
            len(segment_ids), num_lanes, zlib.crc32(segment_ids)
        )
        words = np.concatenate(emitted[::-1]).astype("<u4")
        segments.append(header + states.astype("<u8").tobytes() + words.tobytes())
    return segments[::-1]


def segment_token_count(segment: bytes) -> int:
    """Return the number of tokens in a segment."""
    return _SEGMENT_HEADER.unpack_from(segment)[0]


def decode(segment: bytes, table: FrequencyTable) -> np.ndarray:
    """Decode a segment's token ids from its checkpoint and verify their checksum."""
    num_tokens, num_lanes, checksum = _SEGMENT_HEADER.unpack_from(segment)
    states = np.frombuffer(segment, "<u8", num_lanes, _SEGMENT_HEADER.size)
    words = np.frombuffer(
        segment, "<u4", offset=_SEGMENT_HEADER.size + states.nbytes
    ).astype(np.uint64)
    precision = table.precision
    slot_mask = np.uint64(len(table.owners) - 1)
    rows = np.empty((-(-num_tokens // num_lanes), num_lanes), TOKEN_ID_DTYPE)
    words_read = 0
    for row in rows:
        slots = states & slot_mask
        row[:] = table.owners[slots.view(np.int64)]
        symbols = row.astype(np.intp)
        states = (
            table.widths[symbols] * (states >> precision)
            + slots
            - table.starts[symbols]
        )
        (underflow_lanes,) = (states < _STATE_LOWER_BOUND).nonzero()
        if words_read + len(underflow_lanes) > len(words):
            raise CorruptDataError("a segment ends early")
        states[underflow_lanes] = (
            states[underflow_lanes] << _WORD_BITS
            | words[words_read : words_read + len(underflow_lanes)]
        )
        words_read += len(underflow_lanes)
    ids = rows.ravel()[:num_tokens]
    if zlib.crc32(ids) != checksum:
        raise CorruptDataError("decoded ids do not match their checksum")
    return ids
