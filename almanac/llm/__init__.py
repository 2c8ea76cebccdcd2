"""Operators that prepare text, vectors and conversations for training language models.

Each module holds one operator with its own interface, and the job that applies it to a
folder of tables. Nothing else in the library imports this package."""
