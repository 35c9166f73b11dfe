"""Data warehouse jobs for purchases, customers, payment methods and amenities."""
