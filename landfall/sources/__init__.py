"""Readers for input tables, message streams, CSV lines, text and folders."""
