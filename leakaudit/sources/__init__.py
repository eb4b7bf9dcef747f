"""Readers for the input tables and parsers for the text formats they carry."""
