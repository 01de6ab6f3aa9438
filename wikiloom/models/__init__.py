"""Pluggable models: text encoders, tokenizers and answer generators."""
