"""Operators for preparing text corpora and embeddings at scale: tokenizing,
de-duplication, quality scoring, packing, sharding and exact search."""
