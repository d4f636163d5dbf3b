"""Preparation of text for training language models: extraction, filtering, deduplication and tokenisation."""
