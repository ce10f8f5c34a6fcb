"""Read tables, CSV exports and JSON records, and publish tables, reports and models."""
