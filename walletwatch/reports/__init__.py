"""Fraud reports, significance tests and dashboard tables."""
