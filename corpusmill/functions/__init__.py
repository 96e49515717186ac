"""Column expressions shared by the operators: tokenizers, number parsing, seeded draws."""

from corpusmill.functions.tokenize import split_space, split_tokens, split_whitespace

__all__ = ["split_space", "split_tokens", "split_whitespace"]
