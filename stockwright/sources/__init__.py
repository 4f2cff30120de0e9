"""Readers for the planning extract and storage for results."""
