"""DataFrame-to-DataFrame operators: text, logs, keyed data, graphs and models."""
