"""Fraud detection rules and reports for fraud analysts."""
