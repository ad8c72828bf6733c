"""Model training: one set of boosted trees per market, or one pooled model shared by all markets."""
