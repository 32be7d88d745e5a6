"""Reading raw sources and seeds, and publishing results."""

from sightline.sources.io import (
    RAW_SCHEMAS, SEED_SCHEMAS, load_tables, publish_view,
    read_raw, seed_load, source_scan,
)

__all__ = ["RAW_SCHEMAS", "SEED_SCHEMAS", "load_tables", "publish_view",
           "read_raw", "seed_load", "source_scan"]
