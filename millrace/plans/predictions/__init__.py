"""Model evaluation based on a shared prediction log of scores and ground-truth labels."""
