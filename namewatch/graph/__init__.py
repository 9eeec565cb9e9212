"""Iterative graph algorithms for alias chains, crosspost chains and name co-occurrence."""
