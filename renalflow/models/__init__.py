"""Models trained on ward data for imputation and as fallbacks during service outages."""
