"""Storage for job results, with atomic table updates on any Hadoop file system."""
