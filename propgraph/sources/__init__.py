"""Readers: staged graph tables and GraphML documents."""
