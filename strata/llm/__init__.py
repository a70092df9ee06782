"""Operators for preparing text corpora: deduplication, filtering, scanning,
formatting and tokenization, each written as Spark jobs over whole tables."""
