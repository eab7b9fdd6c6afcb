"""Operators that prepare text, chats and vectors for language-model training.

Each module holds one operator with its own general interface and the jobs built on it.
The operators share a few helpers: ``units`` (text pieces a tokenizer treats alone), connected components
of a link table from ``lapdelta.operators``, and the shared work folder.
"""
