"""Reports on billing, load, machines and data quality, computed from readings and mart tables."""
