"""Operators that prepare text and embedding corpora for model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder with production parameters.
"""
