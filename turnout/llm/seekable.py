"""The seekable Zstandard format: independent frames followed by a seek table of their sizes.

The table is a skippable frame, so any Zstandard tool still reads the file as one stream.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int):
        self.file, self.frame_bytes = file, frame_bytes
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.pending = bytearray()
        self.entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self.entries), len(self.pending)
        self.pending += record
        if len(self.pending) >= self.frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self.entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self.entries) + footer
        self.file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self.pending:
            frame = self.compressor.compress(self.pending)
            self.file.write(frame)
            self.entries.append(struct.pack(_ENTRY, len(frame), len(self.pending)))
            self.pending = bytearray()


class FrameReader:
    """Reads individual frames using the seek table at the end of the file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_start = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_start)
            if footer_start >= 0
            else bytes(_FOOTER_BYTES)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError(
                "The file does not end with a seek table that this reader knows"
            )
        seek_table = file.read_at(
            n_frames * _ENTRY_BYTES, footer_start - n_frames * _ENTRY_BYTES
        )
        self.starts = [
            0,
            *accumulate(size for size, _ in struct.iter_unpack(_ENTRY, seek_table)),
        ]

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. A corrupt frame fails checksum validation."""
        start, stop = self.starts[index : index + 2]
        return zstandard.decompress(self.file.read_at(stop - start, start))
