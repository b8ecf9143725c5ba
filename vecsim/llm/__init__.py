"""Operators for preparing language-model training text at scale.

Each module holds one operator; :mod:`vecsim.llm.queries` applies them to whole tables.
"""
