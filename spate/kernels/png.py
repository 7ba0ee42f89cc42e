"""PNG encoding for RGBA images that are mostly transparent."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_ZLIB_HEADER = b"\x78\x01"
_LAST_DEFLATE_BLOCK = b"\x03\x00"
_ADLER_MODULUS = 65521


class PngWriter:
    """Encodes square images that are transparent outside a single rectangle.

    The transparent scanlines above and below it are compressed once per length and cached, which saves
    most of the work for a small flood on a large tile.
    """

    def __init__(self, size: int):
        self._size = size
        self._line_bytes = 1 + 4 * size
        self._blank_runs: dict[int, bytes] = {}

    def blank(self) -> bytes:
        """Encode a fully transparent image."""
        return self.encode(np.zeros((0, 0, 4), np.uint8), 0, 0)

    def encode(self, pixels: np.ndarray, left: int, top: int) -> bytes:
        """Encode an image with the RGBA ``pixels`` at ``left``, ``top``, and alpha 0 everywhere else."""
        height, width, _ = pixels.shape
        scanlines = np.zeros((height, self._line_bytes), np.uint8)
        scanlines[:, 1 + 4 * left : 1 + 4 * (left + width)] = pixels.reshape(
            height, 4 * width
        )
        bytes_above = top * self._line_bytes
        bytes_below = (self._size - top - height) * self._line_bytes
        checksum = _extend_adler32_with_zeros(
            zlib.adler32(scanlines, _extend_adler32_with_zeros(1, bytes_above)),
            bytes_below,
        )
        stream = [
            _ZLIB_HEADER,
            self._zeros(bytes_above),
            _deflate(scanlines, 1),
            self._zeros(bytes_below),
            _LAST_DEFLATE_BLOCK,
        ]
        return (
            _SIGNATURE
            + _encode_chunk(
                b"IHDR", struct.pack(">IIBBBBB", self._size, self._size, 8, 6, 0, 0, 0)
            )
            + _encode_chunk(b"IDAT", b"".join(stream) + struct.pack(">I", checksum))
            + _encode_chunk(b"IEND", b"")
        )

    def _zeros(self, count: int) -> bytes:
        if count not in self._blank_runs:
            self._blank_runs[count] = _deflate(bytes(count), 6)
        return self._blank_runs[count]


def _deflate(data, level: int) -> bytes:
    """Compress ``data`` into self-contained, byte-aligned deflate blocks that can be concatenated."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    return compressor.compress(data) + compressor.flush(zlib.Z_FULL_FLUSH)


def _extend_adler32_with_zeros(checksum: int, count: int) -> int:
    """Update an Adler-32 checksum with ``count`` zero bytes."""
    high, low = divmod(checksum, 2**16)
    return (high + count * low) % _ADLER_MODULUS * 2**16 + low


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
