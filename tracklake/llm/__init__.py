"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators take documents with ``doc_id`` and
``text`` columns and follow these rules, unless documented otherwise:

* Every input row is a document and produces a result, including duplicates and rows with null ids.
* Null text is treated as an empty string, and text is never truncated.
* Additional columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual output schema.
"""
