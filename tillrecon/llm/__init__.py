"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator with a general interface; :mod:`.queries` applies
them to the tables ``documents``, ``embeddings`` and ``pages`` of a folder.
Nothing outside this subpackage imports it.
"""
