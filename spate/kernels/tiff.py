"""Reader and writer for the GeoTIFF variants commonly used for elevation data.

Supports single-band, north-up, classic TIFF in either byte order, with strips or tiles of integer or
float samples, uncompressed or compressed with Deflate or LZW. The reader seeks to the required segments
(strips or tiles) and decompresses them in chunks. Compressed segments do not support random access, so
decoders are cached between calls: a sequential top-to-bottom read decompresses each byte only once.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from spate.functions.projection import GEOGRAPHIC_EPSG
from spate.grid import Grid
from spate.kernels import lzw

# TIFF 6.0 and GeoTIFF 1.1 tag IDs, plus the de facto standard NoData tag.
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
ORIENTATION = 274
BANDS = 277
STRIP_HEIGHT = 278
STRIP_SIZES = 279
PREDICTOR = 317
TILE_WIDTH = 322
TILE_HEIGHT = 323
TILE_OFFSETS = 324
TILE_SIZES = 325
FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
NODATA = 42113
# GeoTIFF key IDs, and codes for field types, sample formats and compression schemes.
MODEL_KEY = 1024
RASTER_KEY = 1025
GEOGRAPHIC_KEY = 2048
PROJECTED_KEY = 3072
FIELD_TYPES = {
    1: "u1",
    2: "S1",
    3: "u2",
    4: "u4",
    6: "i1",
    8: "i2",
    9: "i4",
    11: "f4",
    12: "f8",
}
SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
PLAIN, LZW, DEFLATE, OLD_DEFLATE = 1, 5, 8, 32946

# Neither Deflate nor LZW can reach this ratio, so a header that implies it is corrupt.
_MAX_COMPRESSION_RATIO = 3000
_OUTPUT_STRIP_HEIGHT = 64
_PIECE_BYTES = 2**20


class TiffError(ValueError):
    """Raised when a file is corrupt or uses an unsupported TIFF variant."""


class _Decoder:
    """Streaming decoder that splits a strip or tile into rows of ``row_bytes`` bytes. ``row`` is the next row."""

    def __init__(self, pieces: Iterator[bytes], row_bytes: int, row: int):
        self._pieces = pieces
        self._line = row_bytes
        self._pending = b""
        self.row = row

    def rows(self, first: int, stop: int) -> Iterator[tuple[int, np.ndarray]]:
        """Advance to row ``stop``, yielding ``(start_row, raw_rows)`` batches from row ``first`` onward."""
        while self.row < stop:
            count = min(len(self._pending) // self._line, stop - self.row)
            if count == 0:
                if (chunk := next(self._pieces, None)) is None:
                    raise TiffError("strip or tile is damaged or too short")
                self._pending = bytes(self._pending) + chunk
                continue
            row = self.row
            raw = np.frombuffer(self._pending, np.uint8, count * self._line).reshape(
                count, self._line
            )
            self.row, self._pending = (
                row + count,
                memoryview(self._pending)[count * self._line :],
            )
            if self.row > first:
                yield max(row, first), raw[max(first - row, 0) :]

    def finish(self) -> None:
        """Drain the remaining data so that Deflate verifies its checksum."""
        for _ in self._pieces:
            pass


class TiffReader:
    """Parses the header of an open TIFF file and reads its rows. Raises :class:`TiffError` on invalid content."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream, self._size = stream, size
        self._decoders: dict[int, _Decoder] = {}
        self._order = {b"II*\0": "<", b"MM\0*": ">"}.get(self._bytes(0, min(size, 4)))
        if self._order is None:
            raise TiffError("not a classic TIFF file" if size else "empty file")
        (ifd_offset,) = struct.unpack(self._order + "I", self._bytes(4, 4))
        (n_entries,) = struct.unpack(self._order + "H", self._bytes(ifd_offset, 2))
        entries = struct.iter_unpack(
            self._order + "HHI4s", self._bytes(ifd_offset + 2, 12 * n_entries + 4)[:-4]
        )
        self._fields = {tag: field for tag, *field in entries}
        self._check_complete()
        self._read_sample_format()
        self._read_layout()
        self.grid = self._read_grid()

    def rows(
        self, first: int, stop: int, left: int = 0, right: int | None = None
    ) -> np.ndarray:
        """Read rows ``[first, stop)`` and columns ``[left, right)`` as float64, with NaN for NoData."""
        right = self.n_cols if right is None else right
        samples = np.empty((stop - first, right - left), self.dtype.newbyteorder("="))
        self._fill(samples, first, left)
        return self.heights(samples)

    def heights(self, samples: np.ndarray) -> np.ndarray:
        """Convert samples from the file's dtype to float64, with NaN for NoData."""
        with np.errstate(over="ignore", invalid="ignore"):
            return np.where(
                np.isfinite(samples) & (samples != self._nodata),
                samples.astype(np.float64),
                np.nan,
            )

    def bands(
        self, first: int, stop: int, height: int, left: int, right: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(top_row, band)`` for each band of ``height`` rows, plus one overlap row below if available.

        Bands can be very wide, so they keep the file's dtype. Convert one slice at a time with :meth:`heights`.
        """
        overlap_row = np.empty((1, right - left), self.dtype.newbyteorder("="))
        self._fill(overlap_row, first, left)
        for top in range(first, stop, height):
            band = np.empty(
                (min(height + 1, self.n_rows - top), right - left), overlap_row.dtype
            )
            band[:1] = overlap_row
            self._fill(band[1:], top + 1, left)
            overlap_row[:] = band[-1:]
            yield top, band

    def verify(self, first: int, stop: int) -> None:
        """Decode and discard rows ``[first, stop)``, raising any error that reading them would raise."""
        for _ in self._pieces(first, stop, 0, self.n_cols):
            pass

    def _check_complete(self) -> None:
        for field_type, count, value_or_offset in self._fields.values():
            size = count * np.dtype(FIELD_TYPES.get(field_type, "u1")).itemsize
            if (
                size > 4
                and struct.unpack(self._order + "I", value_or_offset)[0] + size
                > self._size
            ):
                raise TiffError("file is cut short")

    def _read_sample_format(self) -> None:
        if self._number(BANDS, 1) != 1:
            raise TiffError("more than one band")
        kind = SAMPLE_KINDS.get(self._number(FORMAT, 1))
        bits = self._number(BITS, 1)
        if kind is None or bits not in (8, 16, 32, 64) or (kind, bits) == ("f", 8):
            raise TiffError("unsupported sample type")
        self.dtype = np.dtype(f"{self._order}{kind}{bits // 8}")
        self._compression, self._predictor = self._number(
            COMPRESSION, PLAIN
        ), self._number(PREDICTOR, 1)
        if self._compression not in (
            PLAIN,
            LZW,
            DEFLATE,
            OLD_DEFLATE,
        ) or self._predictor not in (1, 2, 3):
            raise TiffError("unsupported compression")
        self.is_compressed = self._compression != PLAIN
        try:
            self._nodata = float(self._values(NODATA).tobytes().strip(b"\0 ") or "nan")
        except ValueError as error:
            raise TiffError("unreadable NoData value") from error

    def _read_layout(self) -> None:
        self.n_cols, self.n_rows = self._number(WIDTH, 0), self._number(HEIGHT, 0)
        if TILE_OFFSETS in self._fields:
            self._segment_width, self.segment_height = self._number(
                TILE_WIDTH, 0
            ), self._number(TILE_HEIGHT, 0)
            self._offsets, self._sizes = self._integers(TILE_OFFSETS), self._integers(
                TILE_SIZES
            )
        else:
            self._segment_width = self.n_cols
            self.segment_height = min(
                self._number(STRIP_HEIGHT, self.n_rows), self.n_rows
            )
            self._offsets, self._sizes = self._integers(STRIP_OFFSETS), self._integers(
                STRIP_SIZES
            )
        if min(self.n_cols, self.n_rows, self._segment_width, self.segment_height) < 1:
            raise TiffError("no image size")
        self._segments_across = math.ceil(self.n_cols / self._segment_width)
        n_segments = self._segments_across * math.ceil(
            self.n_rows / self.segment_height
        )
        if (
            not len(self._offsets) == len(self._sizes) == n_segments
            or max(self.n_cols, self.n_rows) >= 2**31
        ):
            raise TiffError("strips or tiles do not match the image size")
        if (self._offsets + self._sizes).max() > self._size:
            raise TiffError("file is cut short")
        max_bytes = int(self._sizes.sum()) * (
            1 if self._compression == PLAIN else _MAX_COMPRESSION_RATIO
        )
        if self.n_cols * self.n_rows * self.dtype.itemsize > max_bytes:
            raise TiffError("data is too short for the image size")

    def _read_grid(self) -> Grid:
        scale = self._values(PIXEL_SCALE)
        tiepoint = self._values(TIE_POINT)
        directory = self._integers(GEO_KEYS)
        entries = directory[4 : len(directory) // 4 * 4].reshape(-1, 4).tolist()
        geo_keys = {
            key: value for key, tag_location, _, value in entries if not tag_location
        }
        epsg = geo_keys.get(PROJECTED_KEY) or geo_keys.get(GEOGRAPHIC_KEY, 0)
        if (
            len(scale) < 2
            or len(tiepoint) < 6
            or scale.dtype.kind + tiepoint.dtype.kind != "ff"
            or not 0 < epsg < 32767
        ):
            raise TiffError("no georeference")
        (cell_w, cell_h), (col, row, _, x, y) = (
            scale[:2].tolist(),
            tiepoint[:5].tolist(),
        )
        corner_offset = 0.5 if geo_keys.get(RASTER_KEY) == 2 else 0.0
        xmin = x - (col + corner_offset) * cell_w
        ymax = y + (row + corner_offset) * cell_h
        if (
            not (cell_w > 0 and cell_h > 0 and math.isfinite(xmin + ymax))
            or self._number(ORIENTATION, 1) != 1
        ):
            raise TiffError("not north-up")
        return Grid(epsg, xmin, ymax, cell_w, cell_h)

    def _fill(self, samples: np.ndarray, first: int, left: int) -> None:
        """Fill ``samples`` in place with the window of the same shape starting at row ``first``, column ``left``."""
        right = left + samples.shape[1]
        for row, col, raw in self._pieces(first, first + len(samples), left, right):
            window = self._samples(raw)[:, max(left - col, 0) : right - col]
            samples[row - first :, max(col - left, 0) :][
                : len(window), : window.shape[1]
            ] = window

    def _pieces(
        self, first: int, stop: int, left: int, right: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield decompressed ``(row, col, raw_rows)`` batches from the strips or tiles that intersect a window."""
        for top in (
            range(first - first % self.segment_height, stop, self.segment_height)
            if first < stop
            else ()
        ):
            bottom = min(top + self.segment_height, self.n_rows)
            for segment_col in range(
                left // self._segment_width, math.ceil(right / self._segment_width)
            ):
                index = top // self.segment_height * self._segments_across + segment_col
                for row, raw in self._segment(
                    index, max(first - top, 0), min(stop, bottom) - top, stop >= bottom
                ):
                    yield top + row, segment_col * self._segment_width, raw

    def _segment(
        self, index: int, first: int, stop: int, reads_to_end: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        decoder = self._decoders.pop(index, None)
        if decoder is None or decoder.row > first or not self.is_compressed:
            row_bytes = self._segment_width * self.dtype.itemsize
            row = 0 if self.is_compressed else first
            chunks = self._expanded(
                int(self._offsets[index]) + row * row_bytes,
                int(self._sizes[index]) - row * row_bytes,
            )
            decoder = _Decoder(chunks, row_bytes, row)
        yield from decoder.rows(first, stop)
        if not reads_to_end:
            self._decoders[index] = decoder
        elif self._compression in (DEFLATE, OLD_DEFLATE):
            decoder.finish()

    def _expanded(self, offset: int, size: int) -> Iterator[bytes]:
        chunks = (
            self._bytes(offset + pos, min(size - pos, _PIECE_BYTES))
            for pos in range(0, size, _PIECE_BYTES)
        )
        if self._compression == LZW:
            return lzw.decompress_lzw(chunks)
        return _inflate(chunks) if self.is_compressed else chunks

    def _samples(self, raw: np.ndarray) -> np.ndarray:
        height = len(raw)
        width = self._segment_width
        itemsize = self.dtype.itemsize
        if self._predictor == 2:
            sums = np.cumsum(
                raw.view(f"{self._order}u{itemsize}"), axis=1, dtype=f"u{itemsize}"
            )
            return sums.view(self.dtype.newbyteorder("="))
        if self._predictor == 3:
            byte_planes = np.cumsum(raw, axis=1, dtype=np.uint8).reshape(
                height, itemsize, width
            )
            return (
                byte_planes.swapaxes(1, 2)
                .copy()
                .view(self.dtype.newbyteorder(">"))[..., 0]
            )
        return raw.view(self.dtype)

    def _number(self, tag: int, default: int) -> int:
        values = self._integers(tag)
        return int(values[0]) if len(values) else default

    def _integers(self, tag: int) -> np.ndarray:
        values = self._values(tag)
        if values.dtype.kind not in "iu":
            raise TiffError(f"tag {tag} does not hold integers")
        return values.astype(np.int64)

    def _values(self, tag: int) -> np.ndarray:
        field_type, count, value_or_offset = self._fields.get(tag, (1, 0, b""))
        if field_type not in FIELD_TYPES:
            raise TiffError(f"tag {tag} has an unsupported type")
        dtype = np.dtype(self._order + FIELD_TYPES[field_type])
        size = count * dtype.itemsize
        data = (
            value_or_offset[:size]
            if size <= 4
            else self._bytes(struct.unpack(self._order + "I", value_or_offset)[0], size)
        )
        return np.frombuffer(data, dtype)

    def _bytes(self, offset: int, size: int) -> bytes:
        if min(offset, size) < 0 or offset + size > self._size:
            raise TiffError("file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)


def encode(samples: np.ndarray, grid: Grid, col: int, row: int) -> bytes:
    """Encode float ``samples`` as a Deflate GeoTIFF with its origin at ``(col, row)`` of ``grid``. NaN is NoData."""
    samples = samples.astype(samples.dtype.newbyteorder("<"), copy=False)
    height, width = samples.shape
    strip_height = _OUTPUT_STRIP_HEIGHT
    strips = [
        zlib.compress(samples[top : top + strip_height].tobytes(), 1)
        for top in range(0, height, strip_height)
    ]
    sizes = [len(strip) for strip in strips]
    model, crs_key = (
        (2, GEOGRAPHIC_KEY) if grid.epsg == GEOGRAPHIC_EPSG else (1, PROJECTED_KEY)
    )
    text, short, long, double = 2, 3, 4, 12
    fields = [
        (WIDTH, long, [width]),
        (HEIGHT, long, [height]),
        (BITS, short, [8 * samples.itemsize]),
        (COMPRESSION, short, [DEFLATE]),
        (PHOTOMETRIC, short, [1]),
        (STRIP_OFFSETS, long, np.cumsum([8, *sizes[:-1]])),
        (BANDS, short, [1]),
        (STRIP_HEIGHT, long, [strip_height]),
        (STRIP_SIZES, long, sizes),
        (FORMAT, short, [3]),
        (PIXEL_SCALE, double, [grid.cell_w, grid.cell_h, 0]),
        (TIE_POINT, double, [0, 0, 0, grid.edge_x(col), grid.edge_y(row), 0]),
        (
            GEO_KEYS,
            short,
            [
                1,
                1,
                0,
                3,
                MODEL_KEY,
                0,
                1,
                model,
                RASTER_KEY,
                0,
                1,
                1,
                crs_key,
                0,
                1,
                grid.epsg,
            ],
        ),
        (NODATA, text, np.frombuffer(b"nan\0", "S1")),
    ]
    body = bytearray(b"".join(strips) + bytes(sum(sizes) % 2))
    directory = struct.pack("<H", len(fields))
    for tag, field_type, values in fields:
        data = np.asarray(values, "<" + FIELD_TYPES[field_type]).tobytes()
        if len(data) > 4:
            body, data = body + data, struct.pack("<I", 8 + len(body))
        directory += struct.pack("<HHI4s", tag, field_type, len(values), data)
    return b"II*\0" + struct.pack("<I", 8 + len(body)) + body + directory + bytes(4)


def _inflate(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    try:
        for data in chunks:
            while data and not decompressor.eof:
                yield decompressor.decompress(data, _PIECE_BYTES)
                data = decompressor.unconsumed_tail
    except zlib.error as error:
        raise TiffError("damaged Deflate data") from error
    if not decompressor.eof:
        raise TiffError("damaged Deflate data")
