"""DataFrame transformations that neither read sources nor publish tables."""
