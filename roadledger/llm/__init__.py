"""Text corpus preprocessing for language model training.

Operators take a *documents* table with an integer ``doc_id`` and a string ``text``. Null text is treated as
empty, empty input produces empty output, and extra columns never affect the result, regardless of their names.
Each operator documents how it handles null and duplicate ids. Nothing else in the library depends on this package.
"""
