"""Strict JSON parsing using Spark's variant type.

Spark's casts are lenient: they coerce ``"1.5"`` and ``true`` to numbers. These expressions check
the original JSON type and return null on a type mismatch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

_NUMERIC_ARRAY_PATTERN = r"^[-+.0-9E,\[\]]++$"


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` for :class:`JsonValue`; null unless the input is exactly one JSON value.

    Spark stops parsing after the first value, so a sentinel is appended to detect trailing content. The
    sentinel is a hash of the input, so the input cannot forge it. For duplicate keys, the last value wins.
    Spark rejects duplicate keys unless configured otherwise, so this enables them for the rest of the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    document_sql = _bind_variables(
        "if(try_variant_get(pair, '$[1]', 'string') = marker, pair, NULL)",
        marker=f"sha2({json_col}, 256)",
        pair=f"""try_parse_json(concat('[', {json_col}, ',"', marker, '"]'))""",
    )
    return df.selectExpr("*", f"{document_sql} AS {output_col}")


class JsonValue(NamedTuple):
    """SQL builder for the value at ``path`` in the parsed ``document`` column. Defaults to the root value."""

    document: str
    path: str = "$[0]"

    def member(self, name: str) -> JsonValue:
        """Return the object member with the given case-sensitive name."""
        return JsonValue(self.document, f"{self.path}.{name}")

    def string(self) -> str:
        """Return SQL that extracts a string; other types are returned as JSON text."""
        return f"try_variant_get({self.document}, '{self.path}', 'string')"

    def is_object(self) -> str:
        """Return SQL that checks whether the value is a JSON object."""
        return f"coalesce(startswith({self._text()}, '{{'), false)"

    def only_numbers(self, finite: bool = True) -> str:
        """Return SQL for the compact JSON text of a value containing only arrays and numbers.

        Any other value yields an empty string or null. If ``finite`` is set, all numbers must be finite.
        """
        json_text = self._text()
        if not finite:
            # A number that overflows a double serializes as the string "Infinity"; only the type distinguishes them.
            variant_schema = (
                f"schema_of_variant(try_variant_get({self.document}, '{self.path}'))"
            )
            unquoted = """regexp_replace(text, '"-?Infinity"', '1E999')"""
            json_text = _bind_variables(
                f"if(contains(text, 'Infinity') AND contains({variant_schema}, '<DOUBLE>'), {unquoted}, text)",
                text=json_text,
            )
        return f"regexp_extract({json_text}, r'{_NUMERIC_ARRAY_PATTERN}', 0)"

    def number(self) -> str:
        """Return SQL that extracts a finite number."""
        return f"try_cast({self.only_numbers()} AS double)"

    def number_list(self) -> str:
        """Return SQL that extracts a possibly empty array of finite numbers."""
        return f"from_json({self.only_numbers()}, 'array<double>')"

    def _text(self) -> str:
        return f"to_json(try_variant_get({self.document}, '{self.path}'))"


def _bind_variables(expr: str, **bindings: str) -> str:
    """Wrap ``expr`` in SQL variable bindings. Each is evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr
