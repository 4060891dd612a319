"""Text preprocessing for LLM training: filtering, deduplication, pseudonymization, tokenization and packing.

Nothing else in the library imports this subpackage.
"""
