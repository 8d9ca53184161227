"""Directional-change analysis of market prices on Spark."""
