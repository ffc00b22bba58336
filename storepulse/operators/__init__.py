"""DataFrame -> DataFrame operators. Each takes already-read tables and returns a lazy plan."""
