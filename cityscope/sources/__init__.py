"""Readers for landed raw files and decoded tables."""
