"""Operators that turn raw web text into language-model training data.

Each module holds one operator with its own interface, and the job that runs it
over a data folder. Operators that run Python in tasks import this package
there, so submit the package with the job (``--py-files``) where executors
have no copy of it.
"""
