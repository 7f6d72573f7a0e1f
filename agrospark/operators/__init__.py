"""DataFrame operators: cleaning, ordered series work, sampling, fusion, labels, quality, scoring, telemetry."""
