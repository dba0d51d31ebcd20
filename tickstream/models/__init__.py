"""Clustering, classification and rating models."""
