"""Training corpus preprocessing: filtering, deduplication, redaction, tokenization and packing.

Documents are rows with a ``doc_id`` and a ``text``. Nothing else in the library imports this package.
"""
