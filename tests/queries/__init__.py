"""Tests comparing each built-in query with a brute-force reference implementation."""
