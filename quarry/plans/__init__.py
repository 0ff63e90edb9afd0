"""Spark ML plans: feature stages, classifiers, cross-validation, metrics and batched scoring."""
