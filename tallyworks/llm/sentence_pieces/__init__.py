"""Encode text with a SentencePiece model using a relational lattice, and decode token ids back to text."""
