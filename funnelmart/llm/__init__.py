"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* every input row gets its own result, including duplicates and rows with a null id;
* other columns are ignored regardless of name, and filter operators pass them through unchanged;
* empty input produces an empty result with the usual output schema.
"""
