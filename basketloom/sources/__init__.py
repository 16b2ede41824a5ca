"""Readers and writers for the text formats and storage layouts shared between jobs."""
