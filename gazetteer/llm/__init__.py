"""Preparing text for language-model training: filters, deduplication, packing and token files."""
