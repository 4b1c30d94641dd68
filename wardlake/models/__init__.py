"""Training, tuning, explainability and persistence for readmission models."""
