"""Shared test helpers: synthetic data, reference implementations and assertions."""
