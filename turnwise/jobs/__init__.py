"""Job entry points. Each takes inputs and an output directory, and writes results, reports and quarantined records."""
