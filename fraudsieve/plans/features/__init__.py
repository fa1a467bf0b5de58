"""Feature tables: model inputs, vectors, samples, and user behaviour over time."""
