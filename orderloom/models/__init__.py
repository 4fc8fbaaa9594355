"""Prediction and scoring models trained on warehouse data.

Models evaluated against future events take a cutoff date, train only on data before it, and return
the actual outcome alongside each prediction.
"""
