"""Spark-native build of shelter occupancy and weather tables for forecasting.

The package turns yearly occupancy extracts, all-station daily weather and a log of
externally produced forecasts into cleaned, keyed and feature-ready tables.  Every
stage is a function of DataFrames built from Spark's own operators, so Catalyst
and adaptive execution choose the physical plan; the stages are also wired into
stored layers (``plans.build``) and incremental streams (``streaming``).
"""

__all__ = ["schemas"]
