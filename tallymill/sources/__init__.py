"""Data sources. Every reader uses an explicit schema rather than schema inference."""
