"""Prepare text corpora for training language models: filter, deduplicate, score, mix and pack them.

The operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Nothing else in the
library depends on this package.
"""
