"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only these two
columns, so additional columns may have any name. :mod:`tallywatch.llm.jobs` applies each operator
to a directory of tables. Nothing else in the library depends on this package.
"""
