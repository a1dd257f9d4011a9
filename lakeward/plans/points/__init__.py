"""Geolocated readings: reprojection, density and spatial joins with zones."""
