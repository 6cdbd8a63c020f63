"""MLlib price models: per-fold training, hyperparameter tuning, blending, persistence and explainability."""
