"""Models that are trained on an earlier period and score a later one."""
