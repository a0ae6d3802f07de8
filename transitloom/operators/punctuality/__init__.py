"""Delay, headway and service delivery metrics computed from stored calls."""
