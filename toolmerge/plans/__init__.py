"""Assembled jobs: the two feeds, the tools table and the end-to-end run."""
