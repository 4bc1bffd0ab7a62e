"""Structured Streaming jobs over the interaction topic."""

__all__ = [
           
           ]
