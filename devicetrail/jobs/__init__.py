"""End-to-end batch and periodic jobs."""
