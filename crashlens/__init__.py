"""Road-accident severity analytics on Spark: from raw police reports to evaluated models."""

__version__ = "0.1.0"
