"""Infer each line's topology from observed journeys, and map the journeys onto it."""
