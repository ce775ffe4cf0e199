"""DataFrame-to-DataFrame operators: profiling, targets, features, models, evaluation,
advice, question tables, change streams and URL columns."""
