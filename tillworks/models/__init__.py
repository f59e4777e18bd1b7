"""Forecasting, segmentation and scoring models built on the star schema."""
