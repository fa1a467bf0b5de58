"""Performance evaluation and explainability for saved models."""
