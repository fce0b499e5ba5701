"""Readers of landed pages and text inputs, and table sinks."""
