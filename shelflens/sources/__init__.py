"""Readers for tables, images, models and labels, and writers for results."""
