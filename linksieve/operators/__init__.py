"""Individual pipeline steps that transform DataFrames or fit models."""
