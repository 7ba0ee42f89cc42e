"""Tests for the spate library."""
