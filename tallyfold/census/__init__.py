"""Census configuration: geography, fact families, datasets, rules and pinned deviations."""
