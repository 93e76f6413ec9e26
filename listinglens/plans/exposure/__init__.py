"""Exposure reports across all shops: which are shown, missing, or shown while ineligible."""
