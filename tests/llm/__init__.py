"""Tests for the operators that preprocess training text."""
