"""DataFrame-to-DataFrame operators: targeting, delivery, attribution, analytics, integrity."""
