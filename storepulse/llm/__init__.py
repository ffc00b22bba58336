"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator with its own interface; ``queries`` applies the operators to the
tables of a data folder. Document operators read an id and a text column and ignore every other
column, so extra columns never clash with their own.
"""
