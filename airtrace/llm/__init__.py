"""Preparing training data for language models: filtering, deduplication, scoring, tokenizing."""
