"""Rare machine failure prediction: leakage-free preprocessing, a random forest and a cost-based alarm threshold."""
