"""Embedding and chat models: interfaces, offline implementations and hosted API clients."""
