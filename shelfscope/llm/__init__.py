"""Preparing text corpora for language-model training: scoring, filtering, deduplicating and encoding documents."""
