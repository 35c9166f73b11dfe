"""Query plan utilities: lineage truncation, optimizer barriers and concurrent actions."""
