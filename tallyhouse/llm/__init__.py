"""Operators that prepare text corpora for language model training. Nothing else in the library imports them.

All operators follow the same conventions. A document has an integer ``doc_id`` and a ``text``. Rows with a null id are
excluded, and null text is treated as empty. Other columns are ignored or passed through unchanged, regardless of their
names. Empty input produces empty output. Each operator documents how it handles ties and duplicate ids.
"""
