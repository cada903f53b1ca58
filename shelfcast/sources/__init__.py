"""Readers for the raw layer and writers for the built tables."""
