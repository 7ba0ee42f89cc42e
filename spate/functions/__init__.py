"""Row-level column expressions that can be composed into any Spark query."""
