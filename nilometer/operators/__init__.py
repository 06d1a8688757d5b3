"""DataFrame -> DataFrame operators: warehouse models, incremental tables, readings
analytics, rollups, climate analyses and data quality."""
