"""Forecasting and estimation models. Results are deterministic regardless of input row order."""
