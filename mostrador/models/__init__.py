"""Predictive and statistical models trained on a :class:`mostrador.star.StarSchema`."""
