"""Preparing text for language models: formatting, filtering, deduplication, mixing, tokens."""
