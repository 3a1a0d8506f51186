"""Cross-feed analytics: financial reconciliation, fleet compliance and graph analysis."""
