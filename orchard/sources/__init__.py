"""Readers and writers for the user and sales inputs and report outputs."""
