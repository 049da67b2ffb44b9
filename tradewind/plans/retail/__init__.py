"""The marketplace warehouse: raw tables, the star, review history and reports."""
