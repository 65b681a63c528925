"""Synthetic exports and fault injection for load testing and validating the cleaning rules."""
