"""Prepare text corpora for language model training: label, filter, deduplicate, mix and pack documents.

Nothing else in Foresail depends on this subpackage. Besides NumPy and PyArrow, its tasks require ``xxhash`` and
``tokenizers``.
"""
