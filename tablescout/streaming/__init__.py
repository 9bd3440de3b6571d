"""Structured Streaming operators: conversation history, request intake and answering."""
