"""Churn prediction: features, data splits, boosted trees, model evaluation and explainability."""
