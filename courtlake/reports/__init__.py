"""Analyses of players, teams, rest and coverage."""
