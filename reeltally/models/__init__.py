"""Models for player retention, churn and segmentation.

Training data stays distributed. Only coefficients and cluster centroids are collected to the
driver between iterations.
"""
