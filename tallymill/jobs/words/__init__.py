"""Word counts over text collections."""
