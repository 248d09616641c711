"""DataFrame -> DataFrame building blocks; each takes its input tables as arguments."""
