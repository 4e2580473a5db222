"""Modelling jobs on payment data: scoring, forecasting, peer clustering and rule mining."""
