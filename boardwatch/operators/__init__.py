"""DataFrame-to-DataFrame operators: snapshot, pairs, models and analyses."""
