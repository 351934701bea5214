"""DataFrame-to-DataFrame operators: profiling, exploration, features, scoring, reports."""
