"""Domain definitions for the house-price jobs: tables, candidate models and report tables."""
