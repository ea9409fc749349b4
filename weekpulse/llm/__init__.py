"""Operators that turn a text corpus into training data for language models.

Each operator reads only its documented columns, such as ``doc_id`` and ``text``, and ignores all
others regardless of their names. Nothing else in the library depends on this package.
"""

from weekpulse.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
