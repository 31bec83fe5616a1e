"""Early-termination analytics for clinical-trial registries, on Apache Spark."""

__version__ = "0.1.0"
