"""DataFrame-to-DataFrame building blocks of the delay jobs."""
