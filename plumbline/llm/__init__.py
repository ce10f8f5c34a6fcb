"""Prepare text for training language models: extract, filter, deduplicate, mix and tokenize it.

Operators take and return DataFrames or Columns. Document tables have an integer ``doc_id`` and a
``text`` column. :mod:`plumbline.llm.jobs` applies each operator to the tables in a data directory.
"""
