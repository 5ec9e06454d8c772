"""Readers for input tables and files, and crash-safe output writers."""
