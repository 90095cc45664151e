"""Image-texture analytics on Spark: decoded images to texture feature tables,
feature-store bookkeeping, exact stratified splits, forest training with
feature selection, and batch or streaming scoring with its metrics."""

__version__ = "0.1.0"
