"""Zstandard seekable format: independent frames followed by a seek table of frame sizes in a skippable frame.

Any Zstandard decoder can decompress the whole file. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard

# Layout and magic numbers defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # magic number, payload size in bytes
_ENTRY_FORMAT = "<II"  # a frame's compressed and decompressed size
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic number


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. A record never spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame, self._entries = bytearray(), []
        self.compressed_bytes = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self.compressed_bytes += len(compressed)
        self._frame = bytearray()


class SeekableReader:
    """Reads frames from a file written by `SeekableWriter`. A truncated file or a corrupt frame raises an error."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(footer_bytes, max(file.size() - footer_bytes, 0))
        self.n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, footer.rjust(footer_bytes)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table")
        table_bytes = self.n_frames * struct.calcsize(_ENTRY_FORMAT)
        seek_table = file.read_at(table_bytes, file.size() - footer_bytes - table_bytes)
        self._file = file
        self._starts = list(
            accumulate(
                (size for size, _ in struct.iter_unpack(_ENTRY_FORMAT, seek_table)),
                initial=0,
            )
        )

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
