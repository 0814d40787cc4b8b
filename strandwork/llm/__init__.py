"""Operators that prepare a text corpus for training language models.

Each operator is a module of DataFrame functions, and ``queries`` applies them to a stored corpus.
The subpackage is optional: it uses the library's general helpers, and nothing else imports it.
"""
