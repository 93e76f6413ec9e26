"""Tests for listinglens."""
