"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, pseudonymise, tokenise and pack documents, which are rows with
a ``doc_id`` and a ``text``. Nothing else in the library imports this package.
"""
