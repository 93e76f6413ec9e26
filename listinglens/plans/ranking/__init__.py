"""Ranking analysis: ad kinds by position, changes over time, and head-to-head shop comparisons."""
