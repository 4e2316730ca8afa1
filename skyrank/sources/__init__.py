"""Readers, writers and scratch locations."""
