"""Cleaning, sales reports and basket analysis for order lines from monthly shop files."""
