"""Readers and writers: declared table schemas, manifests, scoring
parameters and versioned stored tables."""
