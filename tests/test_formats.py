"""Tests for the TIFF and PNG kernels against independent readers and writers. All corrupt files are synthetic."""

import io
import tracemalloc
from contextlib import suppress
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spate.grid import Grid
from spate.kernels import lzw, tiff
from spate.kernels.png import PngWriter
from tests.support.formats import coloured_pixels, lzw_compress, make_tiff, read_tiff

GEOREFERENCE = (4269, (-96.0, 41.5), (0.25, 0.5))
SAMPLES = np.random.default_rng(0).integers(0, 120, (21, 19))


def decode(content: bytes):
    reader = tiff.TiffReader(io.BytesIO(content), len(content))
    return reader, reader.rows(0, reader.n_rows)


def decompress_in_chunks(compressed: bytes) -> bytes:
    return b"".join(
        lzw.decompress_lzw(
            compressed[start : start + 1000]
            for start in range(0, len(compressed), 1000)
        )
    )


@pytest.mark.parametrize(
    "kind", ["u1", "i1", "u2", "i2", "u4", "i4", "i8", "f2", "f4", "f8"]
)
def test_all_encodings_decode_to_same_samples(kind):
    expected = np.where(SAMPLES == 7, np.nan, SAMPLES)
    for byte_order, compression, predictor, tile_size in product(
        "<>", (1, 5, 8), (1, 2, 3), (None, 16)
    ):
        options = {
            "order": byte_order,
            "compression": compression,
            "predictor": predictor,
            "tile": tile_size,
        }
        reader, samples = decode(
            make_tiff(SAMPLES.astype(kind), *GEOREFERENCE, nodata=7, **options)
        )
        np.testing.assert_array_equal(samples, expected, str(options))
        np.testing.assert_array_equal(
            reader.rows(5, 18, 3, 17), expected[5:18, 3:17], str(options)
        )
        assert reader.grid == Grid(4269, -96.0, 41.5, 0.25, 0.5)


@pytest.mark.parametrize("compression", [1, 8])
def test_windowed_read_of_large_strip_uses_bounded_memory(compression):
    samples = np.arange(3000 * 2000, dtype="f4").reshape(3000, 2000) // 64
    content = make_tiff(samples, *GEOREFERENCE, compression=compression, strip=3000)
    reader = tiff.TiffReader(io.BytesIO(content), len(content))
    tracemalloc.start()
    window, (_, peak_bytes) = (
        reader.rows(2700, 3000, 100, 300),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    np.testing.assert_array_equal(window, samples[2700:, 100:300])
    assert peak_bytes < samples.nbytes / 3


@pytest.mark.parametrize(
    "layout",
    [{"compression": 8}, {"compression": 5}, {"compression": 8, "tile": 512}],
    ids=str,
)
def test_bands_decompress_each_byte_once(monkeypatch, layout):
    class ReadTrackingBytesIO(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    monkeypatch.setattr(tiff, "_PIECE_BYTES", 500)
    samples = np.random.default_rng(4).integers(0, 99, (1025, 20)).astype("i2")
    read_sizes = []
    content = make_tiff(samples, *GEOREFERENCE, strip=len(samples), **layout)
    bands = dict(
        tiff.TiffReader(ReadTrackingBytesIO(content), len(content)).bands(
            0, len(samples), 64, 2, 19
        )
    )
    assert list(bands) == list(range(0, len(samples), 64))
    for top, band in bands.items():
        np.testing.assert_array_equal(band, samples[top : top + 65, 2:19])
    assert sum(read_sizes) < 1.05 * len(content) and max(read_sizes) <= 500


def test_lzw_with_long_codes_and_table_resets():
    samples = np.random.default_rng(1).normal(size=(90, 90)).astype("f4")
    np.testing.assert_array_equal(
        decode(make_tiff(samples, *GEOREFERENCE, compression=5, strip=90))[1], samples
    )


def test_lzw_decodes_tiff_specification_example():
    bits = (
        "".join(format(code, "09b") for code in (256, 7, 258, 8, 8, 258, 6, 6, 257))
        + "0" * 7
    )
    strip = np.frombuffer(int(bits, 2).to_bytes(11), "u1").reshape(1, -1)
    content = make_tiff(strip, *GEOREFERENCE, tags={256: (3, [9]), 259: (3, [5])})
    assert decode(content)[1].tolist() == [[7, 7, 7, 8, 8, 7, 7, 6, 6]]


@pytest.mark.parametrize("symbols", [1, 2, 16, 256])
@pytest.mark.parametrize("size", [1, 2, 255, 4000, 60_000])
def test_lzw_round_trip(symbols, size):
    uncompressed = (
        np.random.default_rng(size).integers(0, symbols, size, np.uint8).tobytes()
    )
    compressed = lzw_compress(uncompressed)
    assert decompress_in_chunks(compressed) == uncompressed
    assert uncompressed.startswith(
        decompress_in_chunks(compressed[: len(compressed) // 2])
    )


@pytest.mark.parametrize("height", [0, -9999])
def test_lzw_decompresses_constant_data_in_bounded_memory(height):
    uncompressed = np.full(250_000, height, "f4").tobytes()
    compressed = lzw_compress(uncompressed)
    tracemalloc.start()
    actual, (_, peak_bytes) = (
        decompress_in_chunks(compressed),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert actual == uncompressed
    assert peak_bytes < 4 * len(uncompressed)


def test_lzw_handles_missing_resets_and_undefined_code():
    def pack_codes(codes):
        bits = "".join(
            format(code, f"0{min((258 + n).bit_length(), 12)}b")
            for n, code in enumerate(codes)
        )
        return int(bits + "0" * (-len(bits) % 8), 2).to_bytes((len(bits) + 7) // 8)

    literals = [n % 251 for n in range(10_000)]
    assert decompress_in_chunks(pack_codes([*literals, 258, 257])) == bytes(
        [*literals, 0, 1]
    )
    assert decompress_in_chunks(pack_codes([7, 258, 300, 8, 257])) == bytes([7, 7, 7])


def test_tie_point_offset_from_origin():
    content = make_tiff(
        SAMPLES.astype("u1"),
        *GEOREFERENCE,
        tags={33922: (12, [4, 2, 0, -95.0, 40.5, 0])},
    )
    assert decode(content)[0].grid == Grid(4269, -96.0, 41.5, 0.25, 0.5)


@pytest.mark.parametrize(
    ("tags", "problem"),
    [
        ({277: (3, [3])}, "more than one band"),
        ({259: (3, [7])}, "unsupported compression"),
        ({258: (3, [4])}, "unsupported sample type"),
        ({34735: None}, "no georeference"),
        ({33550: (12, [1, -1, 0])}, "not north-up"),
        ({279: (4, [133, 133, 10**6])}, "cut short"),
        ({279: (4, [133, 133, 9])}, "too short"),
        ({257: (3, [99])}, "do not match"),
        ({256: (4, [2**31 - 1])}, "too short"),
    ],
)
def test_invalid_tiff_raises_descriptive_error(tags, problem):
    with pytest.raises(tiff.TiffError, match=problem):
        decode(make_tiff(SAMPLES.astype("u1"), *GEOREFERENCE, tags=tags))


def test_rejects_truncated_files():
    content = make_tiff(SAMPLES.astype("i2"), *GEOREFERENCE, compression=8)
    for length in range(len(content)):
        with pytest.raises(tiff.TiffError):
            decode(content[:length])


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([1, 5, 8]),
    st.sampled_from([None, 16]),
    st.dictionaries(st.integers(1, 340), st.integers(0, 255), max_size=4),
)
def test_corrupt_files_raise_only_tiff_errors(compression, tile_size, corrupt_bytes):
    content = bytearray(
        make_tiff(
            SAMPLES[:9, :9].astype("i2"),
            *GEOREFERENCE,
            compression=compression,
            tile=tile_size,
            nodata=7,
        )
    )
    for position, byte in corrupt_bytes.items():
        content[-position] = byte
    with suppress(tiff.TiffError):
        decode(bytes(content))


@pytest.mark.parametrize("epsg", [4269, 3857])
def test_encoded_tiff_is_readable_by_independent_reader(epsg):
    samples = np.random.default_rng(2).normal(size=(150, 3))
    samples[70, 1] = np.nan
    *header, cells = read_tiff(
        tiff.encode(samples, Grid(epsg, 10.0, 50.0, 2.0, 4.0), 5, -3)
    ).values()
    assert header == [epsg, 20.0, 62.0, 2.0, 4.0, 3, 150, "float64"]
    np.testing.assert_array_equal(np.array(cells, float), samples.ravel())


@pytest.mark.parametrize(
    ("left", "top", "width", "height"),
    [(0, 0, 256, 256), (255, 255, 1, 1), (9, 0, 3, 2), (7, 100, 5, 9)],
)
def test_png_pixels(left, top, width, height):
    pixels = np.random.default_rng(3).integers(1, 256, (height, width, 4), np.uint8)
    expected = {
        (left + c, top + r): pixels[r, c].tobytes().hex().upper()
        for r, c in np.ndindex(height, width)
    }
    assert coloured_pixels(PngWriter(256).encode(pixels, left, top)) == expected
