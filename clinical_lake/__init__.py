"""Spark jobs that turn raw clinical feeds (HL7 v2 messages, claims files,
drug-label API responses) into clean, validated and de-identified tables."""

__version__ = "0.1.0"
