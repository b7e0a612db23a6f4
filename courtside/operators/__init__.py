"""General DataFrame operators: first row per key, key and parent checks, top-k per group."""

from courtside.operators.dedupe import first_per_key, last_per_key
from courtside.operators.integrity import has_parent, keep_with_parents, rows_with_absent_key
from courtside.operators.numbering import numbered
from courtside.operators.ranking import top_k_per_group

__all__ = [
    "first_per_key",
    "last_per_key",
    "numbered",
    "has_parent",
    "keep_with_parents",
    "rows_with_absent_key",
    "top_k_per_group",
]
