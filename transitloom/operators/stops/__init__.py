"""Geospatial stop operators: map layers, cross-dataset proximity and station conflation."""
