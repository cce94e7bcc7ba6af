"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. :mod:`scanhouse.llm.queries` applies each operator to
the tables in a data directory. See this package's ``README.md`` for a description of each operator.
"""
