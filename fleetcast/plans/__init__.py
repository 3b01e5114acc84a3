"""Whole jobs built from the operators: cleaning, features, models, backtests."""
