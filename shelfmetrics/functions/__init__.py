"""Column expressions: metric aggregates, ratios, file-name and date helpers."""
