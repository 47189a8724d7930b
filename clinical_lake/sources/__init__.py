"""Readers for the landed inputs: the message feed, claims members, label
responses and raw files."""
