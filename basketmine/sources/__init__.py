"""Input readers, result writers and intermediate data on shared storage."""
