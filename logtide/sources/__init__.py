"""Readers for message logs, text feeds and offset tables."""
