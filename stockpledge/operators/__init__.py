"""DataFrame operators of the commitment and exception reports, and related jobs."""
