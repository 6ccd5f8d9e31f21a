"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over a DataFrame of documents, vectors or
conversations; ``jobs`` applies them to a folder of tables.
"""
