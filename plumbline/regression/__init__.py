"""Least-squares models: specification, fitting, validation, selection and diagnostics."""
