"""Event warehouse: loads exported files into raw, fact and dimension tables."""
