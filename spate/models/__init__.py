"""Models fitted to elevation data: legends, clusters, flood curves, survey bias and terrain."""
