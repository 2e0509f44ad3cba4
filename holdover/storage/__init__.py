"""Storage for job output and state."""
