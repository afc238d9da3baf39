"""Preparation of training text: deduplication, filtering, tokenising and packing of a document table.

Every operator takes a ``documents``-like table (``doc_id``, ``text``; some also ``lang`` or
``source``), ignores other columns and treats a null text as empty unless it says otherwise.
``jobs`` has one function per operator that applies it to a stored table folder.
"""
