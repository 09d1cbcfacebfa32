"""Operators that prepare text for language-model training: filtering, deduplication, tokens and chat data."""
