"""Skew-tolerant utilities for joining, ordering and materializing intermediate results."""
