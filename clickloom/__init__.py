"""Generate, transform, deliver and analyse app clickstream events on Apache Spark."""

__version__ = "0.2.0"
