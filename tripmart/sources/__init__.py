"""Sources and sinks: raw tables, delivered CSV files, layer tables."""
