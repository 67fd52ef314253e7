"""Column-level building blocks shared by the operators (all JVM-side expressions)."""

from tidepool.functions.integers import strict_long
from tidepool.functions.tokens import TOKEN_PATTERN, with_line_term_counts, tokens

__all__ = [
    "TOKEN_PATTERN",
    "with_line_term_counts",
    "strict_long",
    "tokens",
]
