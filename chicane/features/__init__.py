"""Per-result features: form, reliability, positions gained and teammate deltas."""
