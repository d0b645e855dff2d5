"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame."""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, the checksum flag, and struct layouts for the seek table's header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_HEAD, _ENTRY, _FOOT = "<II", "<III", "<IBI"
_HEAD_BYTES, _ENTRY_BYTES, _FOOT_BYTES = map(struct.calcsize, (_HEAD, _ENTRY, _FOOT))


class FrameWriter:
    """Appends frames to a stream. :meth:`finish` writes the seek table."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries = bytearray()
        self.frames = 0
        self.size = 0

    def write(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )
        self.frames += 1
        self.size += len(frame)

    def finish(self) -> None:
        table = self._entries + struct.pack(
            _FOOT, self.frames, HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(_HEAD, SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads individual frames from a stream. Raises ``OSError`` if the seek table or a requested frame is corrupt."""

    def __init__(self, stream: BinaryIO, size: int, name: str):
        self._stream, self._name = stream, name
        n_frames, flags, magic = struct.unpack(
            _FOOT, self._bytes_at(size - _FOOT_BYTES, _FOOT_BYTES)
        )
        table_offset = size - _FOOT_BYTES - n_frames * _ENTRY_BYTES
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise OSError(f"{name} does not end in a seek table with checksums")
        entries = np.frombuffer(
            self._bytes_at(table_offset, n_frames * _ENTRY_BYTES), "<u4"
        ).reshape(n_frames, 3)
        self._entries = entries.astype(np.int64)
        self._before = np.cumsum(self._entries[:, :2], axis=0) - self._entries[:, :2]
        if self._entries[:, 0].sum() + _HEAD_BYTES != table_offset:
            raise OSError(f"The seek table of {name} does not add up to its size")

    def content_before(self, frame_index: int) -> int:
        """Return the total decompressed size of all preceding frames."""
        return int(self._before[frame_index, 1])

    def read(self, frame_index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[
            frame_index
        ].tolist()
        try:
            content = zstandard.decompress(
                self._bytes_at(int(self._before[frame_index, 0]), compressed_size)
            )
        except zstandard.ZstdError as error:
            raise OSError(
                f"Frame {frame_index} of {self._name} is damaged: {error}"
            ) from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise OSError(
                f"Frame {frame_index} of {self._name} is damaged: it does not match the seek table"
            )
        return content

    def _bytes_at(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise OSError(f"{self._name} is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(length)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
