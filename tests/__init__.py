"""Tests for the stockwright library."""
