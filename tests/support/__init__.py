"""Synthetic test data and naive reference implementations that share no code with the library."""
