"""Z-order (Morton) encoding, which produces sort keys that preserve spatial locality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_BITS_PER_AXIS = 31


def z_key(col: str, row: str) -> Column:
    """Interleave the low 31 bits of two SQL expressions: bit i maps to bit 2i for ``col`` and 2i + 1 for ``row``."""
    return expr(f"{_spread_bits_sql(col)} | shiftleft({_spread_bits_sql(row)}, 1)")


def z_key_scalar(col: int, row: int) -> int:
    """Compute :func:`z_key` for two Python ints. The key increases with each argument unless it changes sign."""
    col_bits, row_bits = (
        int(f"{index % 2**_BITS_PER_AXIS:b}", 4) for index in (col, row)
    )
    return col_bits | row_bits << 1


def _spread_bits_sql(index: str) -> str:
    # Parsing binary digits as base 4 moves bit i to bit 2i.
    return f"cast(conv(bin(cast({index} AS bigint) & {2**_BITS_PER_AXIS - 1}), 4, 10) AS bigint)"
