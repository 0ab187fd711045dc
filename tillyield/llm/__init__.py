"""Preparing text collections for language-model training: filtering, deduplication, tokens."""
