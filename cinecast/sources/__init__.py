"""Readers for the rating tables, text dumps and zip archives."""
