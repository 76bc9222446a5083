"""DataFrame-to-DataFrame building blocks; column names are parameters."""
