"""Readers of the raw extracts and the stored layers that stages write and read back."""

from sheltercast.sources.layers import Warehouse, broadcast_row_limit, checkpoint_root, warehouse_root
from sheltercast.sources.readers import (
    conform,
    extract_path,
    scan_occupancy_shards,
    scan_predictions,
    scan_weather_shards,
)

__all__ = [
    "Warehouse",
    "checkpoint_root",
    "conform",
    "extract_path",
    "scan_occupancy_shards",
    "scan_predictions",
    "scan_weather_shards",
    "broadcast_row_limit",
    "warehouse_root",
]
