"""Vectorized TIFF LZW decompression, a few thousand codes at a time.

Between two table resets, the width of a code depends only on its position, so a whole run of
codes can be unpacked at once. Table entry n is the output of code n of the run plus the next byte,
so every byte is a literal or a copy of an earlier byte, and no table has to be built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from spate.kernels.graph import find_roots

# The two control codes of TIFF 6.0, the first table entry, and the table sizes at which the code width increases.
_CLEAR, _END, _FIRST_ENTRY = 256, 257, 258
_NARROWEST = 9
_WIDEST = 12
_WIDER_FROM = (512, 1024, 2048)
_TABLE_SIZE = 4096
# Vectorized decoding needs several indexes per output byte, so runs that average more bytes per code
# than this are decoded sequentially instead.
_MAX_TRACED_BYTES = 16


def decompress_lzw(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Incrementally decompress consecutive ``chunks``, stopping at the end of the data or the first invalid code."""
    for codes in _runs(iter(chunks)):
        undefined = np.flatnonzero(codes - _FIRST_ENTRY >= np.arange(len(codes)))
        yield _decode_run_vectorized(codes[: undefined[0]] if len(undefined) else codes)
        if len(undefined):
            return


def _runs(chunks: Iterator[bytes]) -> Iterator[np.ndarray]:
    """Yield each run of codes between control codes, reading ahead only as far as the next run could need."""
    data, word_at_byte = b"", np.empty(0, ">u4")
    bit_offset, max_codes = 0, _TABLE_SIZE
    while True:
        while 8 * len(data) - bit_offset < max_codes * _WIDEST and (
            chunk := next(chunks, b"")
        ):
            data = data[bit_offset // 8 :] + chunk
            bit_offset = bit_offset % 8
            word_at_byte = np.ndarray(len(data), ">u4", data + bytes(3), strides=1)
        bits_left = 8 * len(data) - bit_offset
        entries = _FIRST_ENTRY + np.arange(min(max_codes, bits_left // _NARROWEST))
        widths = _NARROWEST + np.searchsorted(_WIDER_FROM, entries, side="right")
        ends = np.cumsum(widths)
        count = np.searchsorted(ends, bits_left, side="right")
        widths, starts = widths[:count], bit_offset + (ends - widths)[:count]
        codes = word_at_byte[starts >> 3] >> (32 - widths - (starts & 7)) & (
            (1 << widths) - 1
        )
        controls = np.flatnonzero((codes == _CLEAR) | (codes == _END))
        stop = controls[0] if len(controls) else count
        if stop == max_codes:
            max_codes *= 2
            continue
        if stop:
            yield codes[:stop]
        if stop == count or codes[stop] == _END:
            return
        bit_offset += ends[stop]


def _decode_run_vectorized(codes: np.ndarray) -> bytes:
    is_copy = codes >= _FIRST_ENTRY
    source = np.where(is_copy, codes - _FIRST_ENTRY, np.arange(len(codes)))
    # A copy is one byte longer than its source, so find the depth of each copy chain by pointer jumping.
    depth, jump = is_copy.astype(np.int64), source
    while (increment := depth[jump]).any():
        depth, jump = depth + increment, jump[jump]
    lengths = depth + 1
    starts = np.cumsum(lengths) - lengths
    if lengths.sum() > _MAX_TRACED_BYTES * len(codes):
        return _decode_run_sequential(codes, starts[source], lengths)
    distances = np.repeat(starts - starts[source], lengths)
    literals = find_roots(np.arange(len(distances)) - distances)
    return np.repeat(codes.astype(np.uint8), lengths)[literals].tobytes()


def _decode_run_sequential(
    codes: np.ndarray, source_offsets: np.ndarray, lengths: np.ndarray
) -> bytes:
    """Decode one code at a time, which suits the long repeats produced by flat terrain and NoData."""
    decoded = bytearray()
    for code, offset, length in zip(
        codes.tolist(), source_offsets.tolist(), lengths.tolist()
    ):
        # A copy can overlap its own output by one byte, so read the last byte after appending the others.
        last = offset + length - 1
        decoded += decoded[offset:last]
        decoded.append(decoded[last] if code >= _FIRST_ENTRY else code)
    return bytes(decoded)
