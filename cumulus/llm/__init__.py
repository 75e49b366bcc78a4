"""Preparing text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text`` and any further
columns) and, below it, the job that applies the operator to a whole source folder.
"""
