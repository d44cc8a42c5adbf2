"""Fitted models for shot and pass probabilities, ratings, roles and player similarity."""
