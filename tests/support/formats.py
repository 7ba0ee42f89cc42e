"""Byte-level TIFF encoding and decoding and PNG decoding, implemented directly from the specifications."""

from __future__ import annotations

import math
import struct
import zlib
from itertools import accumulate

import numpy as np

_TIFF_TYPE_FORMATS = {1: "B", 2: "c", 3: "H", 4: "I", 12: "d"}


def lzw_compress(data: bytes) -> bytes:
    bits, table, prefix = format(256, "09b"), {}, b""

    def code_to_bits(code: int) -> str:
        return format(code, f"0{(258 + len(table)).bit_length()}b")

    for byte in data:
        candidate = prefix + bytes([byte])
        if len(candidate) == 1 or candidate in table:
            prefix = candidate
            continue
        bits += code_to_bits(table.get(prefix, prefix[0]))
        table[candidate], prefix = 258 + len(table), bytes([byte])
        if 258 + len(table) == 4094:
            bits, table = bits + code_to_bits(256), {}
    bits += code_to_bits(table.get(prefix, prefix[0]))
    table[b""] = 0
    bits += code_to_bits(257)
    bits += "0" * (-len(bits) % 8)
    return bytes(int(bits[offset : offset + 8], 2) for offset in range(0, len(bits), 8))


def lzw_expand(data: bytes) -> bytes:
    bits = "".join(format(byte, "08b") for byte in data)
    offset = 0
    table = []
    previous = None
    output = []
    while True:
        code_width = min((259 + len(table)).bit_length(), 12)
        code = int(bits[offset : offset + code_width], 2)
        offset = offset + code_width
        if code == 257:
            return b"".join(output)
        if code == 256:
            table, previous = [], None
            continue
        entry = (
            bytes([code])
            if code < 256
            else (
                table[code - 258]
                if code - 258 < len(table)
                else previous + previous[:1]
            )
        )
        if previous is not None:
            table.append(previous + entry[:1])
        output.append(previous := entry)


def make_tiff(
    samples,
    epsg,
    origin,
    cell_size,
    *,
    order="<",
    compression=1,
    predictor=1,
    tile=None,
    strip=7,
    nodata=None,
    tags=(),
):
    """Encode a 2-D array as a GeoTIFF. ``tags`` adds or overrides fields; a value of None removes the field."""
    height, width = samples.shape
    itemsize = samples.dtype.itemsize
    if tile:
        padded = np.pad(samples, [(0, -height % tile), (0, -width % tile)])
        chunks = [
            padded[r : r + tile, c : c + tile]
            for r in range(0, height, tile)
            for c in range(0, width, tile)
        ]
    else:
        chunks = [samples[top : top + strip] for top in range(0, height, strip)]

    def encode_scanline(scanline: np.ndarray) -> bytes:
        if predictor == 3:
            big_endian = scanline.astype(scanline.dtype.newbyteorder(">")).tobytes()
            planes = b"".join(big_endian[plane::itemsize] for plane in range(itemsize))
            return bytes((b - a) % 256 for a, b in zip(b"\0" + planes, planes))
        words = scanline.copy().view(f"u{itemsize}").tolist()
        if predictor == 2:
            words = [(b - a) % 256**itemsize for a, b in zip([0, *words], words)]
        return b"".join(
            word.to_bytes(itemsize, "little" if order == "<" else "big")
            for word in words
        )

    compress = {1: bytes, 5: lzw_compress, 8: zlib.compress}[compression]
    segments = [compress(b"".join(map(encode_scanline, chunk))) for chunk in chunks]
    byte_counts = [len(segment) for segment in segments]
    offsets = list(accumulate([8, *byte_counts[:-1]]))
    tile_fields = {
        322: (3, [tile]),
        323: (3, [tile]),
        324: (4, offsets),
        325: (4, byte_counts),
    }
    fields = {
        256: (4, [width]),
        257: (3, [height]),
        258: (3, [8 * itemsize]),
        259: (3, [compression]),
        317: (3, [predictor]),
        339: (3, ["_uif".index(samples.dtype.kind)]),
        33550: (12, [*cell_size, 0]),
        33922: (12, [0, 0, 0, *origin, 0]),
        34735: (3, [1, 1, 0, 1, 2048 if epsg == 4269 else 3072, 0, 1, epsg]),
        42113: (
            None
            if nodata is None
            else (2, [bytes([char]) for char in f"{nodata}\0".encode()])
        ),
        **(
            tile_fields
            if tile
            else {273: (4, offsets), 278: (4, [strip]), 279: (4, byte_counts)}
        ),
        **dict(tags),
    }
    body, ifd_entries = b"".join(segments), []
    for tag, (field_type, values) in sorted(item for item in fields.items() if item[1]):
        data = struct.pack(
            f"{order}{len(values)}{_TIFF_TYPE_FORMATS[field_type]}", *values
        )
        if len(data) > 4:
            body, data = body + data, struct.pack(order + "I", 8 + len(body))
        ifd_entries.append(
            struct.pack(order + "HHI4s", tag, field_type, len(values), data)
        )
    header = (b"II" if order == "<" else b"MM") + struct.pack(
        order + "HI", 42, 8 + len(body)
    )
    return (
        header
        + body
        + struct.pack(order + "H", len(ifd_entries))
        + b"".join(ifd_entries)
        + bytes(4)
    )


def read_tiff(data: bytes) -> dict | None:
    """Return a GeoTIFF's header fields and ``cells``, or None if it cannot be decoded."""
    try:
        return _read_tiff(data)
    except (KeyError, ValueError, struct.error, zlib.error):
        return None


def _read_tiff(data: bytes) -> dict | None:
    order = {b"II": "<", b"MM": ">"}[data[:2]]
    (ifd_offset,) = struct.unpack_from(order + "I", data, 4)
    tags = {277: (1,), 317: (1,), 339: (1,), 42113: (b"nan",)}
    for n in range(struct.unpack_from(order + "H", data, ifd_offset)[0]):
        tag, dtype, count, value_offset = struct.unpack_from(
            order + "HHII", data, ifd_offset + 2 + 12 * n
        )
        fmt = f"{order}{count}{_TIFF_TYPE_FORMATS[dtype]}"
        tags[tag] = struct.unpack_from(
            fmt,
            data,
            value_offset if struct.calcsize(fmt) > 4 else ifd_offset + 10 + 12 * n,
        )
    if tags[277] != (1,):
        return None
    (width,), (height,), itemsize = tags[256], tags[257], tags[258][0] // 8
    dtype = f"{'_uif'[tags[339][0]]}{itemsize}"
    chunk_w, chunk_h = (
        (tags[322][0], tags[323][0]) if 324 in tags else (width, tags[278][0])
    )
    chunk_origins = [
        (left, top)
        for top in range(0, height, chunk_h)
        for left in range(0, width, chunk_w)
    ]
    grid = np.zeros((height, width + chunk_w))
    for (left, top), offset, length in zip(
        chunk_origins, tags.get(324) or tags[273], tags.get(325) or tags[279]
    ):
        (raw,) = struct.unpack_from(f"{length}s", data, offset)
        raw = {1: bytes, 5: lzw_expand, 8: zlib.decompress}[tags[259][0]](raw)
        for row in range(min(chunk_h, height - top)):
            scanline = raw[row * chunk_w * itemsize : (row + 1) * chunk_w * itemsize]
            if tags[317] == (3,):
                planes = [total % 256 for total in accumulate(scanline)]
                values = np.frombuffer(
                    bytes(
                        byte for col in range(chunk_w) for byte in planes[col::chunk_w]
                    ),
                    ">" + dtype,
                )
            elif tags[317] == (2,):
                words = [
                    total % 256**itemsize
                    for total in accumulate(
                        np.frombuffer(scanline, f"{order}u{itemsize}").tolist()
                    )
                ]
                values = np.array(words, f"u{itemsize}").view(dtype)
            else:
                values = np.frombuffer(scanline, order + dtype)
            grid[top + row, left : left + chunk_w] = values
    nodata = float(b"".join(tags[42113]).rstrip(b"\0"))
    geo_keys = dict(zip(tags[34735][4::4], tags[34735][7::4]))
    return {
        "epsg": geo_keys.get(3072) or geo_keys[2048],
        "xmin": tags[33922][3],
        "ymax": tags[33922][4],
        "cell_w": tags[33550][0],
        "cell_h": tags[33550][1],
        "n_cols": width,
        "n_rows": height,
        "cell_type": np.dtype(dtype).name,
        "cells": [
            z if math.isfinite(z) and z != nodata else None
            for z in grid[:, :width].ravel().tolist()
        ],
    }


def coloured_pixels(png: bytes) -> dict[tuple[int, int], str]:
    """Return the RGBA hex colour of each non-transparent pixel in a 256 x 256 PNG, keyed by (column, row)."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(png):
        length, chunk_type = struct.unpack_from(">I4s", png, offset)
        assert struct.unpack_from(">I", png, offset + 8 + length) == (
            zlib.crc32(png[offset + 4 : offset + 8 + length]),
        )
        chunks[chunk_type], offset = (
            png[offset + 8 : offset + 8 + length],
            offset + 12 + length,
        )
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
    assert struct.unpack(">IIBBBBB", chunks[b"IHDR"]) == (256, 256, 8, 6, 0, 0, 0)
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        256, 1025
    )
    assert not scanlines[:, 0].any()
    pixels = scanlines[:, 1:].reshape(256, 256, 4)
    return {
        (col, row): pixels[row, col].tobytes().hex().upper()
        for row, col in np.argwhere(pixels[..., 3]).tolist()
    }
