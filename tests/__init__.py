"""Tests for lakeloom."""
