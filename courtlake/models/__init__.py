"""Ratings, estimates and forecasts."""
