"""Operators for preparing text corpora: deduplication, filters, classifiers, search and encodings."""
