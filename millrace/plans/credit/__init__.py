"""Credit default risk: a fixed baseline formula and random forests that aim to outperform it on imbalanced data."""
