"""Readers of landed tables and stored documents, and the board sink."""
