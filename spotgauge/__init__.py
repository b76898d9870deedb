"""Price and capacity-risk analytics for spot compute pools, on Spark."""

__version__ = "1.0.0"
