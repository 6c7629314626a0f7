"""Operators that prepare text, pages and embeddings for training language models.

Each module holds one operator; ``jobs.py`` applies them to the tables of a
data folder.
"""
