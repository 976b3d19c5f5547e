"""Reader and writer for the seekable Zstandard format: independent frames plus a seek table.

The seek table lists the frame sizes and is stored in a trailing skippable frame, so any Zstandard
tool can still decompress the file sequentially.
"""

from itertools import accumulate
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Writes records into frames of about `frame_bytes` uncompressed. Records never span frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(pack(_ENTRY_FORMAT, len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-calcsize(_FOOTER_FORMAT), 2)
        num_frames, descriptor, magic = unpack(
            _FOOTER_FORMAT, file.read(calcsize(_FOOTER_FORMAT))
        )
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end with a seek table")
        file.seek(-calcsize(_FOOTER_FORMAT) - num_frames * calcsize(_ENTRY_FORMAT), 2)
        entries = iter_unpack(
            _ENTRY_FORMAT, file.read(num_frames * calcsize(_ENTRY_FORMAT))
        )
        self._offsets = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame, verified against its checksum."""
        start, end = self._offsets[index : index + 2]
        self._file.seek(start)
        return zstandard.decompress(self._file.read(end - start))
