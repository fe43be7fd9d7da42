"""trinet: triangle listing and triangle analytics for large undirected graphs on Spark.

Every public function takes and returns lazy DataFrames (or writes tables), so
results stay distributed and compose with ordinary Spark code.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
