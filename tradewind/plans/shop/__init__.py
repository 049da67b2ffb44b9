"""Traffic, order and inventory analytics for the online shop."""
