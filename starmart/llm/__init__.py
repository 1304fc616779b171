"""Operators that prepare text for training language models.

*Documents* are rows with an integer ``doc_id``, a ``text`` and, for dataset mixing, a ``source``.
*Embeddings* are rows with an integer ``vec_id`` and an ``embedding`` array. In all operators, null
text is treated as an empty string, extra columns do not affect the computation, and output columns
overwrite existing columns of the same name.
"""
