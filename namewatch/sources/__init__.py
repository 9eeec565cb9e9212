"""Readers for the input tables, subscription files and dictionary folders, and the feed downloader."""
