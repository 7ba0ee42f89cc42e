"""NumPy helpers that run inside tasks, each on one bounded piece of a raster or graph."""
