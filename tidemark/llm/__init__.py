"""Operators for preparing text corpora, pages and embeddings as training data."""
