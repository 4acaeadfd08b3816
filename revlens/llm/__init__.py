"""Operators that prepare documents, vectors and dialogues for training language models."""
