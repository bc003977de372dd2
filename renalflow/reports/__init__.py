"""Reports on stored predictions: subject coverage, alert metrics and model evaluation."""
