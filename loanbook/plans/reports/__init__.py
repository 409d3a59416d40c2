"""Loan portfolio reports: volume, defaults, losses, curves, concentration and risk factors."""
