"""Column expressions shared by the operators."""

from eventide.functions.tokens import TOKEN_PATTERN, matches_any, query_tokens, tokens

__all__ = ["TOKEN_PATTERN", "matches_any", "query_tokens", "tokens"]
