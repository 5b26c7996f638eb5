"""Operators for preparing text corpora: scoring, deduplication, tokenisation and redaction."""
