"""Machine learning models trained on sales history. Each job trains and scores in one run."""
