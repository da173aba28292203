"""Forecasting for many daily time series: an additive model, a sequence model and their ensemble."""
