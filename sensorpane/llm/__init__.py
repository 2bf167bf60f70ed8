"""Operators that prepare text corpora for training language models.

Near-duplicate search over vectors and texts, exact de-duplication, URL
filters, tokenizing and packing, quality and toxicity classifiers, archive
revisit resolution and tool-call linking.  Each module holds one operator
with its own general interface; ``queries`` applies them to the corpus tables
``documents``, ``embeddings``, ``pages``, ``labels`` and ``conversations``.
"""
