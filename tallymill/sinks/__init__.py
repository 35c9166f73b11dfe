"""Output sinks: text, JSON and CSV folders, and record stores that accept small batches."""
