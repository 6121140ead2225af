"""Read and write the seekable Zstandard format: independent frames followed by a skippable table of their sizes."""

import os
import struct
from collections.abc import Iterable
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts of the seek table.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_CHECKSUM_FLAG = 0x80


def write_frames(file: BinaryIO, frames: Iterable[bytes], level: int = 3) -> None:
    """Write each frame independently compressed and checksummed, then append the seek table."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    entries = []
    for frame in frames:
        compressed = compressor.compress(frame)
        file.write(compressed)
        entries.append(struct.pack(_ENTRY_FORMAT, len(compressed), len(frame)))
    seek_table = b"".join(entries) + struct.pack(
        _FOOTER_FORMAT, len(entries), 0, _SEEKABLE_MAGIC
    )
    file.write(
        struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
    )


class FrameReader:
    """Random-access reader for individual frames of a seekable Zstandard file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        table_end = file.seek(max(0, file.seek(0, os.SEEK_END) - footer_bytes))
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read(footer_bytes).ljust(footer_bytes)
        )
        entry_bytes = struct.calcsize(_ENTRY_FORMAT) + (
            4 if flags & _CHECKSUM_FLAG else 0
        )
        if magic != _SEEKABLE_MAGIC or num_frames * entry_bytes > table_end:
            raise ValueError("the file does not end in a seek table")
        file.seek(table_end - num_frames * entry_bytes)
        seek_table = file.read(num_frames * entry_bytes)
        compressed_sizes = (
            struct.unpack_from(_ENTRY_FORMAT, seek_table, i * entry_bytes)[0]
            for i in range(num_frames)
        )
        self._offsets = [0, *accumulate(compressed_sizes)]

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        self._file.seek(self._offsets[index])
        return self._decompressor.decompress(
            self._file.read(self._offsets[index + 1] - self._offsets[index])
        )
