"""End-to-end batch jobs and incrementally maintained tables."""
