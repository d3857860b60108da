"""Fitting, validating and saving churn classifiers with MLlib."""
