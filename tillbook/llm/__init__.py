"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text``. Token IDs are packed into one binary value per row as
little-endian unsigned 32-bit integers, which Spark can slice and ``numpy.frombuffer`` can read without copying.
"""
