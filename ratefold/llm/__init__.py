"""Operators that turn web pages, documents and embeddings into training data for language models.

Every operator processes full texts and takes its column names as arguments. Operators that add
columns preserve the others, overwriting any input column of the same name. Task memory scales with
the longest single text, never with the size of a partition, source or duplicate cluster.
"""
