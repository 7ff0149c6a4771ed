"""Job entry points that run operators, write their outputs and report quarantined records."""
