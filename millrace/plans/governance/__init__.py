"""Cross-domain checks: source table key uniqueness and the integrity of both star schemas in a shared catalog."""
