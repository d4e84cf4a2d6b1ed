"""Preparation of text for language-model training: cleaning, scoring, formatting."""
