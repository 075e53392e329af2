"""Click models: fitting, scoring, evaluation and the registry of training runs."""
