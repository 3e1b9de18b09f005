"""Domain-free DataFrame operators for dimensional modelling."""

from claimstar.operators.bands import close_pairs
from claimstar.operators.connected import components
from claimstar.operators.lookups import fill_defaults, join_spread, lookup_key, match_counts
from claimstar.operators.numbering import COPIES, expand_copies, number_rows
from claimstar.operators.profiling import (
    duplicate_keys,
    null_counts,
    one_row,
    row_and_distinct_counts,
    zero_if_null,
)
from claimstar.operators.ranking import latest_per_key, top_k
from claimstar.operators.running import running
from claimstar.operators.validity import valid_on, versions

__all__ = [
    "COPIES",
    "close_pairs",
    "components",
    "duplicate_keys",
    "expand_copies",
    "join_spread",
    "fill_defaults",
    "latest_per_key",
    "lookup_key",
    "match_counts",
    "null_counts",
    "number_rows",
    "one_row",
    "row_and_distinct_counts",
    "running",
    "top_k",
    "valid_on",
    "versions",
    "zero_if_null",
]
