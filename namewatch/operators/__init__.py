"""DataFrame transformations for parsing, matching, counting and analysis."""
