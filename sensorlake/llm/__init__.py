"""Preparing text corpora for model training: deduplication, quality, mixing, tokens, privacy.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text``, and for some ``source``),
works on whole texts and returns one row per document or the documents themselves.  Input
columns are kept inside one struct while an operator works, so extra columns may have any names.
"""
