"""Batch jobs over prices, company reports and risk ratings, composed from the operators."""
